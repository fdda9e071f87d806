-- Each dataset's rows before and after preprocessing.
-- uses: perishable_receipts, perishable_lines, clean_weather, weekly_promotions
SELECT
    'sales' AS dataset,
    (SELECT count(*) FROM product_receipts) AS rows_in,
    count(*) AS rows_out,
    NULL::BIGINT AS chunks
FROM perishable_receipts
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM store_inventory), count(*), count(DISTINCT day)
FROM perishable_lines
UNION ALL
SELECT 'weather', count(*), count(*), NULL FROM clean_weather
UNION ALL
SELECT 'promotions', (SELECT count(*) FROM promo_customers), count(*), NULL FROM weekly_promotions
