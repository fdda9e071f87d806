-- Each product's sales over every seven-day period.
-- uses: current_feed_rows
SELECT
    product_id, period_start, period_start + 6 AS period_end,
    count(*) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM (SELECT *, day - unnest(range(7))::INTEGER AS period_start FROM current_feed_rows)
GROUP BY product_id, period_start
