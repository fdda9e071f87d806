-- Each distinct description of a perishable product.
-- uses: perishable_receipts
SELECT DISTINCT product_id, product_name, category, unit_price FROM perishable_receipts
