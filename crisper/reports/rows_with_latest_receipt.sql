-- Each perishable daily row with its product's most recent receipt.
-- uses: daily_rows, perishable_receipts, day_weather
SELECT
    store_id, d.product_id, d.day, units_sold, r.line_no AS receipt_line_no, date_received,
    stock_quantity, coalesce(predicted_waste_risk, 'Low') AS predicted_waste_risk
FROM daily_rows d
LEFT JOIN perishable_receipts r ON r.product_id = d.product_id AND date_received <= d.day
LEFT JOIN day_weather w ON w.day = date_received
WHERE perishable
QUALIFY row_number() OVER (PARTITION BY d.line_no ORDER BY date_received DESC, r.line_no DESC) = 1
