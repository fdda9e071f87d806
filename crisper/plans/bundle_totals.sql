-- What an exported bundle holds per product.
-- uses: facts
SELECT
    product_id, sum(units_sold)::BIGINT AS total_units_sold, count(*) AS fact_rows, 'ok' AS status
FROM facts
GROUP BY product_id
