-- Every receipt, with nulls for missing values and its day parsed.
SELECT
    line_no,
    nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name,
    nullif(catagory, '') AS category,
    nullif(unit_price, '') AS unit_price,
    stock_quantity,
    nullif(date_received, '') AS date_text,
    CASE
        WHEN regexp_full_match(date_received, '\d{4}-\d\d-\d\d')
            THEN try_cast(date_received AS DATE)
        WHEN regexp_full_match(date_received, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_received, '%m/%d/%Y')::DATE
    END AS date_received
FROM product_receipts
