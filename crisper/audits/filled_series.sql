-- Levels and prices filled from each listing's last known value.
-- uses: keyed_lines
WITH filled AS (
    SELECT
        line_no, store_id, product_id, day,
        last_value(inventory_level IGNORE NULLS) OVER so_far AS inventory_level,
        last_value(price IGNORE NULLS) OVER so_far AS price,
        last_value(competitor_pricing IGNORE NULLS) OVER so_far AS competitor_pricing,
        list_count([k.inventory_level, k.price, k.competitor_pricing]) AS given
    FROM keyed_lines k
    WINDOW so_far AS (PARTITION BY store_id, product_id ORDER BY day, line_no)
)
SELECT
    * EXCLUDE (given),
    (list_count([inventory_level, price, competitor_pricing]) - given)::INTEGER AS filled_cells
FROM filled
