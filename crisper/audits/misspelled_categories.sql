-- Near misses of the perishable categories, with the rows and units behind them.
SELECT dataset, category, meant, count(*) AS row_count, coalesce(sum(units), 0)::BIGINT AS units
FROM (
    SELECT 'sales' AS dataset, catagory AS category, stock_quantity AS units FROM product_receipts
    UNION ALL
    SELECT 'inventory', category, units_sold FROM store_inventory
)
JOIN unnest(['Fruits & Vegetables', 'Dairy', 'Seafood', 'Groceries']) perishables(meant)
    ON regexp_replace(replace(lower(category), '&', 'and'), '\s', '', 'g')
        = replace(replace(lower(meant), '&', 'and'), ' ', '')
WHERE category <> meant
GROUP BY ALL
