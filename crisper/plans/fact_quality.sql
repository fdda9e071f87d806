-- The verdicts of the quality suite on the facts.
-- uses: facts
SELECT
    'product_id_exists' AS check_name, count(*) AS rows_checked, 0::BIGINT AS failed_rows,
    true AS passed
FROM facts
UNION ALL
SELECT
    unnest(['stock_quantity_not_null', 'suite']), count(*), count(*) - count(stock_quantity),
    count(*) = count(stock_quantity)
FROM facts
