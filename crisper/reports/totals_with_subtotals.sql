-- Units and revenue by region, category and month, with subtotals.
-- uses: daily_rows
SELECT
    (3 - grouping(store_region) - grouping(category) - grouping(month_start))::INTEGER AS depth,
    store_region, category, month_start,
    count(*) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(units_sold * price * (1 - coalesce(discount, 0) / 100)), 0) AS revenue
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM daily_rows)
GROUP BY ROLLUP (store_region, category, month_start)
HAVING count(*) > 0
