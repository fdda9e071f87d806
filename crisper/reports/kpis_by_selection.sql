-- The dashboard's figures for each setting of its risk filter.
-- uses: facts, product_dimension
SELECT
    selection,
    coalesce(sum(stock_quantity), 0)::BIGINT AS total_stock,
    round_even(sum(units_sold) * 100 / count(units_sold), 0) / 100 AS avg_demand,
    count(*) FILTER (predicted_waste_risk = 'High') AS high_risk_items
FROM unnest([
    'none', 'Low', 'Medium', 'High', 'Low+Medium', 'Low+High', 'Medium+High', 'Low+Medium+High'
]) settings(selection)
LEFT JOIN (facts JOIN product_dimension USING (product_id))
    ON contains(selection, predicted_waste_risk)
GROUP BY selection
