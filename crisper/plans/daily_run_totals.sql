-- Rows and control totals of every table that the daily run stores.
-- uses: star_table_sizes, weekly_promotions
SELECT
    table_name,
    row_count,
    control_total::BIGINT AS control_total,
    NOT EXISTS (SELECT 1 FROM facts WHERE stock_quantity IS NULL) AS quality_passed
FROM (
    SELECT * FROM star_table_sizes
    UNION ALL
    SELECT 'sales_perishables', count(*), coalesce(sum(stock_quantity), 0) FROM perishable_receipts
    UNION ALL SELECT 'weather_daily_clean', count(*), NULL FROM clean_weather
    UNION ALL SELECT 'promotions_weekly', count(*), NULL FROM weekly_promotions
    UNION ALL SELECT 'inventory', count(*), coalesce(sum(units_sold), 0) FROM perishable_lines
)
