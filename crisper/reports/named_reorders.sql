-- Reorder recommendations with product names.
-- uses: reorders, product_dimension
SELECT product_id, product_name, mean_stock, recommended_reorder
FROM reorders
LEFT JOIN product_dimension USING (product_id)
