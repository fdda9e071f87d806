-- Runs of days without a line for a listing.
-- uses: daily_rows
WITH gaps AS (
    SELECT
        store_id, product_id,
        day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY store_id, product_id ORDER BY day) - 1 AS gap_end
    FROM daily_rows
)
SELECT
    *,
    (gap_end - gap_start + 1)::INTEGER AS gap_days,
    NOT EXISTS (
        SELECT 1 FROM daily_rows d
        WHERE d.store_id = gaps.store_id AND d.day BETWEEN gap_start AND gap_end
    ) AS store_outage
FROM gaps
WHERE gap_end >= gap_start
