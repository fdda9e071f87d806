-- Receipts and inventory lines side by side in file order.
-- uses: perishable_receipts, perishable_lines
SELECT
    row_id, r.line_no AS receipt_line_no, product_name, stock_quantity,
    l.line_no AS inventory_line_no, store_id, units_sold
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS row_id FROM perishable_receipts) r
JOIN (SELECT *, row_number() OVER (ORDER BY line_no) AS row_id FROM perishable_lines) l
    USING (row_id)
