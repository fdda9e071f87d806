-- Each product's latest receipt.
-- uses: perishable_receipts
SELECT product_id, product_name, category, unit_price, date_received, line_no
FROM perishable_receipts
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY date_received DESC NULLS LAST, line_no DESC
) = 1
