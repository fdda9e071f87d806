-- Sales against each listing's ordinary day.
-- uses: daily_rows
WITH used AS (
    SELECT *
    FROM daily_rows
    WHERE units_sold >= 0 AND discount BETWEEN 0 AND 100 AND holiday_promotion IN (0, 1)
), baselines AS (
    SELECT store_id, product_id, avg(units_sold) AS baseline
    FROM used
    WHERE discount = 0 AND holiday_promotion = 0
    GROUP BY ALL
)
SELECT
    category, discount, holiday_promotion,
    count(*) AS row_count,
    sum(units_sold)::BIGINT AS units_sold,
    sum(baseline) AS baseline_units,
    sum(units_sold) / sum(baseline) AS lift
FROM used
JOIN baselines USING (store_id, product_id)
WHERE baseline > 0
GROUP BY ALL
