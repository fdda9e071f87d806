-- One chunk per day, numbered by first appearance.
-- uses: perishable_lines
SELECT
    day,
    (row_number() OVER (ORDER BY min(line_no)) - 1)::INTEGER AS chunk_no,
    'inventory_chunk_' || chunk_no || '_' || day || '.csv' AS chunk_name,
    count(*) AS row_count,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM perishable_lines
GROUP BY day
