-- The last inventory line of each store, product and day.
-- uses: keyed_lines
SELECT *
FROM keyed_lines
QUALIFY line_no = max(line_no) OVER (PARTITION BY store_id, product_id, day)
