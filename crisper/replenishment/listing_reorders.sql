-- A reorder for each store and perishable product.
-- uses: daily_rows
SELECT
    store_id, product_id,
    max(day) AS last_day,
    arg_max(inventory_level - units_sold, day) AS closing_stock,
    avg(units_sold) AS mean_demand,
    1.65 * coalesce(stddev_samp(units_sold), 0) AS safety_stock,
    greatest(0, ceil(round(mean_demand + safety_stock - closing_stock, 9)))::BIGINT
        AS recommended_reorder
FROM daily_rows
WHERE perishable AND units_sold BETWEEN 0 AND inventory_level
GROUP BY store_id, product_id
