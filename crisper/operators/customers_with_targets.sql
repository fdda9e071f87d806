-- Promoted customers beside the next campaign's targets.
SELECT
    customer_id,
    CASE WHEN c.here AND t.here THEN 'both' WHEN c.here THEN 'promoted' ELSE 'target' END
        AS found_in,
    resp,
    if(isnan(c.card_tenure), NULL, c.card_tenure) AS card_tenure,
    c.num_promoted,
    if(isnan(c.avg_bal), NULL, c.avg_bal) AS avg_bal,
    if(isnan(t.card_tenure), NULL, t.card_tenure) AS target_card_tenure,
    t.num_promoted AS target_num_promoted,
    if(isnan(t.avg_bal), NULL, t.avg_bal) AS target_avg_bal
FROM (SELECT *, true AS here FROM promo_customers) c
FULL JOIN (SELECT *, true AS here FROM promo_targets) t USING (customer_id)
