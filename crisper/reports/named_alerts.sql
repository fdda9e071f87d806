-- Alerts with product names.
-- uses: low_stock_alerts, product_dimension
SELECT product_id, product_name, stock_quantity, predicted_waste_risk
FROM low_stock_alerts
LEFT JOIN product_dimension USING (product_id)
