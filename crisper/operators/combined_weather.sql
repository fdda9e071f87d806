-- Both weather files end to end.
SELECT
    row_number() OVER (ORDER BY file_no, line_no) AS row_no,
    nullif(weather_date, '') AS weather_date,
    if(isnan(meantemp), NULL, meantemp) AS meantemp,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_speed), NULL, wind_speed) AS wind_speed
FROM (
    SELECT 0 AS file_no, * FROM weather_history
    UNION ALL BY NAME
    SELECT 1 AS file_no, * FROM weather_recent
)
