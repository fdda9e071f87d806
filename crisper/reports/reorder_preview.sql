-- Stock beside reorder for the first ten named recommendations.
-- uses: named_reorders
SELECT
    bar_no,
    unnest(['Stock_Quantity', 'recommended_reorder']) AS measure,
    product_id,
    product_name,
    unnest([mean_stock, recommended_reorder]) AS quantity
FROM (
    SELECT *, (row_number() OVER (ORDER BY product_id, product_name NULLS FIRST))::INTEGER AS bar_no
    FROM named_reorders
)
WHERE bar_no <= 10
