-- The errors of the stores' own forecast per category and month.
-- uses: daily_rows
SELECT
    category,
    date_trunc('month', day)::DATE AS month_start,
    count(*) AS row_count,
    count(*) FILTER (demand_forecast < 0) AS negative_forecasts,
    avg(miss) AS bias,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    sum(abs(miss)) / nullif(sum(abs(units_sold)), 0) AS wape
FROM (SELECT *, demand_forecast - units_sold AS miss FROM daily_rows)
WHERE isfinite(miss)
GROUP BY ALL
