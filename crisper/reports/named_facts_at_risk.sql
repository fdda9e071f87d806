-- Medium and High risk facts with product names.
-- uses: facts, product_dimension
SELECT product_id, product_name, stock_quantity, units_sold, predicted_waste_risk
FROM facts
LEFT JOIN product_dimension USING (product_id)
WHERE predicted_waste_risk IN ('Medium', 'High')
