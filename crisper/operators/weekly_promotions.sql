-- Promotion totals per tenth of the range of card tenure.
WITH ranged AS (
    SELECT *, min(card_tenure) OVER () AS low, max(card_tenure) OVER () AS high
    FROM promo_customers
    WHERE isfinite(card_tenure)
)
SELECT
    CASE
        WHEN low = high THEN 5
        ELSE 1 + len([k FOR k IN range(1, 10) IF low + k * ((high - low) / 10) < card_tenure])
    END::INTEGER AS synthetic_week,
    coalesce(sum(resp), 0)::BIGINT AS resp,
    coalesce(sum(num_promoted), 0)::BIGINT AS num_promoted,
    avg(if(isnan(avg_bal), NULL, avg_bal)) AS avg_bal
FROM ranged
GROUP BY 1
