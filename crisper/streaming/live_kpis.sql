-- The dashboard's figures per risk level, from the feed.
-- uses: feed_facts, product_dimension
SELECT
    predicted_waste_risk,
    count(*) AS row_count,
    coalesce(sum(stock_quantity), 0)::BIGINT AS total_stock,
    round_even(sum(units_sold) * 100 / count(units_sold), 0) / 100 AS avg_demand
FROM feed_facts
JOIN product_dimension USING (product_id)
GROUP BY predicted_waste_risk
