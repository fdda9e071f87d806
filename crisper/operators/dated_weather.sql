-- The combined weather with its day parsed and nothing filled.
-- uses: combined_weather
SELECT
    *,
    CASE
        WHEN regexp_full_match(weather_date, '\d{4}-\d\d-\d\d') THEN try_cast(weather_date AS DATE)
        WHEN regexp_full_match(weather_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(weather_date, '%m/%d/%Y')::DATE
    END AS day
FROM combined_weather
