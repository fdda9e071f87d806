-- Dated versions of each product's name, category and price.
-- uses: perishable_receipts
WITH per_day AS (
    SELECT *, [product_name, category, unit_price] AS attributes
    FROM perishable_receipts
    WHERE product_id IS NOT NULL AND date_received IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id, date_received)
), starts AS (
    SELECT *
    FROM per_day
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY product_id ORDER BY date_received)
)
SELECT
    product_id,
    (row_number() OVER timeline)::INTEGER AS version_no,
    product_name, category, unit_price,
    date_received AS valid_from,
    lead(date_received) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY product_id ORDER BY date_received)
