-- Each day's last weather row, with its spoilage risk.
-- uses: clean_weather
SELECT
    day,
    meantemp,
    humidity,
    CASE
        WHEN meantemp > 25 AND humidity > 80 THEN 'High'
        WHEN meantemp > 20 AND humidity > 70 THEN 'Medium'
        ELSE 'Low'
    END AS predicted_waste_risk
FROM clean_weather
WHERE day IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY day)
