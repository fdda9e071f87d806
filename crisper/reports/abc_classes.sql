-- Products classed by their share of units sold.
-- uses: daily_rows
WITH sold AS (
    SELECT product_id, sum(units_sold)::BIGINT AS units_sold FROM daily_rows GROUP BY product_id
), ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS place,
        sum(units_sold) OVER ranking AS so_far,
        sum(units_sold) OVER () AS all_units
    FROM sold
    WHERE units_sold > 0
    WINDOW ranking AS (ORDER BY units_sold DESC, product_id)
)
SELECT
    product_id, units_sold, place,
    so_far / all_units AS cumulative_share,
    CASE
        WHEN (so_far - units_sold) * 100 < all_units * 80 THEN 'A'
        WHEN (so_far - units_sold) * 100 < all_units * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
