-- Days and seasons filled from the line above.
-- uses: inventory_lines
SELECT
    line_no,
    last_value(l.day IGNORE NULLS) OVER so_far AS day,
    last_value(seasonality IGNORE NULLS) OVER so_far AS seasonality,
    max(CASE WHEN l.day IS NOT NULL THEN line_no END) OVER so_far AS day_from_line
FROM inventory_lines l
WINDOW so_far AS (ORDER BY line_no)
