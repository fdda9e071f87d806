-- The facts with risk rated by stock alone.
-- uses: perishable_receipts, perishable_lines
SELECT
    product_id, r.category, date_received, stock_quantity, units_sold,
    CASE WHEN stock_quantity < 5 THEN 'High' ELSE 'Low' END AS predicted_waste_risk
FROM perishable_receipts r
JOIN perishable_lines USING (product_id)
