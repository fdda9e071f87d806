-- Rows and control totals of the star schema and the tables that derive from it.
-- uses: facts, product_dimension, date_dimension, reorders, low_stock_alerts
SELECT
    'fact_inventory' AS table_name,
    count(*) AS row_count,
    coalesce(sum(units_sold), 0) AS control_total
FROM facts
UNION ALL SELECT 'dim_products', count(*), NULL FROM product_dimension
UNION ALL SELECT 'dim_dates', count(*), NULL FROM date_dimension
UNION ALL SELECT 'optimized_reorders', count(*), coalesce(sum(recommended_reorder), 0) FROM reorders
UNION ALL SELECT 'alerts', count(*), coalesce(sum(stock_quantity), 0) FROM low_stock_alerts
