-- Each day with its weather rows and receipts.
-- uses: clean_weather, perishable_receipts
WITH observed AS (
    SELECT day, count(*) AS lines, count(DISTINCT [meantemp, humidity]) AS variants
    FROM clean_weather
    GROUP BY day
), received AS (
    SELECT date_received AS day, count(*) AS receipts FROM perishable_receipts GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM observed
    UNION
    SELECT day FROM received WHERE day IS NOT NULL
)
SELECT
    day,
    coalesce(lines, 0) AS weather_rows,
    coalesce(receipts, 0) AS receipt_rows,
    CASE
        WHEN lines IS NULL THEN 'missing'
        WHEN lines = 1 THEN 'single'
        WHEN variants = 1 THEN 'repeated'
        ELSE 'conflicting'
    END AS status
FROM days
LEFT JOIN observed USING (day)
LEFT JOIN received USING (day)
