-- Each region's ten best-selling perishables per week.
-- uses: daily_rows
SELECT
    store_region, week_start,
    (row_number() OVER ranking)::INTEGER AS place,
    product_id, units_sold, stores
FROM (
    SELECT
        store_region, date_trunc('week', day)::DATE AS week_start, product_id,
        sum(units_sold)::BIGINT AS units_sold,
        count(DISTINCT store_id) AS stores
    FROM daily_rows
    WHERE perishable AND store_region IS NOT NULL AND units_sold IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (PARTITION BY store_region, week_start ORDER BY units_sold DESC, product_id)
QUALIFY place <= 10
