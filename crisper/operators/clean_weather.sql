-- The weather with each gap filled from the line above.
-- uses: dated_weather
SELECT
    row_no,
    last_value(day IGNORE NULLS) OVER so_far AS day,
    last_value(meantemp IGNORE NULLS) OVER so_far AS meantemp,
    last_value(humidity IGNORE NULLS) OVER so_far AS humidity,
    last_value(wind_speed IGNORE NULLS) OVER so_far AS wind_speed
FROM dated_weather
WINDOW so_far AS (ORDER BY row_no)
