-- The receipts of perishable goods.
-- uses: receipt_lines
SELECT *
FROM receipt_lines
WHERE category IN ('Fruits & Vegetables', 'Dairy', 'Seafood', 'Groceries')
