-- Facts and reorders before and after the last 28 days are taken in.
-- uses: lots, perishable_lines
WITH pairs AS (
    SELECT
        product_id, stock_quantity, units_sold,
        greatest(day, date_received) <= (SELECT max(day) - 28 FROM inventory_lines) AS is_old
    FROM lots
    JOIN perishable_lines USING (product_id)
), shortfalls AS (
    SELECT
        product_id,
        count(*) FILTER (is_old) AS facts_before,
        count(*) AS facts_after,
        avg(units_sold) FILTER (is_old) - avg(stock_quantity) FILTER (is_old) AS short_before,
        avg(units_sold) - avg(stock_quantity) AS short_after
    FROM pairs
    GROUP BY product_id
)
SELECT
    product_id, facts_before, facts_after,
    if(short_before < 0, 0, ceil(round(short_before, 9)))::BIGINT AS reorder_before,
    if(short_after < 0, 0, ceil(round(short_after, 9)))::BIGINT AS reorder_after
FROM shortfalls
