-- Each daily row's stock in days of the past week's sales.
-- uses: daily_rows
SELECT
    store_id, product_id, day,
    (count(units_sold) OVER past_week)::INTEGER AS days_observed,
    avg(units_sold) OVER past_week AS mean_units,
    CASE WHEN mean_units > 0 THEN inventory_level / mean_units END AS cover_days
FROM daily_rows
WINDOW past_week AS (
    PARTITION BY store_id, product_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING
)
