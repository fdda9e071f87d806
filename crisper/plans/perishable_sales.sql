-- The processed sales file.
-- uses: perishable_receipts
SELECT
    line_no, product_id, product_name, category, unit_price, stock_quantity,
    date_text AS date_received
FROM perishable_receipts
