-- How often each dataset's dates take each form.
-- uses: receipt_lines, inventory_lines, dated_weather
SELECT
    dataset,
    CASE
        WHEN coalesce(date_text, '') = '' THEN 'missing'
        WHEN day IS NULL THEN 'invalid'
        WHEN date_text = day::VARCHAR THEN 'iso'
        ELSE 'us'
    END AS date_form,
    count(*) AS row_count,
    min(day)::VARCHAR AS first_day,
    max(day)::VARCHAR AS last_day
FROM (
    SELECT 'sales' AS dataset, date_text, date_received AS day FROM receipt_lines
    UNION ALL SELECT 'inventory', inventory_date, day FROM inventory_lines
    UNION ALL SELECT 'weather', weather_date, day FROM dated_weather
)
GROUP BY ALL
