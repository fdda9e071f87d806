-- Per product, both sides of the sales-inventory join.
-- uses: perishable_receipts, perishable_lines
WITH received AS (
    SELECT product_id, count(*) AS n, count(DISTINCT [product_name, category, unit_price]) AS kinds
    FROM perishable_receipts
    GROUP BY product_id
), stocked AS (
    SELECT product_id, count(*) AS n FROM perishable_lines GROUP BY product_id
)
SELECT
    coalesce(r.product_id, s.product_id) AS product_id,
    coalesce(r.n, 0) AS receipt_rows,
    coalesce(s.n, 0) AS inventory_rows,
    coalesce(kinds, 0) AS dim_rows,
    if(r.product_id = s.product_id, r.n * s.n, 0) AS joined_rows,
    CASE
        WHEN r.product_id = s.product_id THEN 'matched'
        WHEN r.product_id IS NOT NULL THEN 'receipts_only'
        WHEN s.product_id IS NOT NULL THEN 'inventory_only'
        ELSE 'no_id'
    END AS status
FROM received r
FULL JOIN stocked s ON r.product_id IS NOT DISTINCT FROM s.product_id
