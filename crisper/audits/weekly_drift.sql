-- Each week's population stability index per column, over the deciles of the 28 days before.
-- uses: inventory_lines
WITH cells AS (
    SELECT day, column_name, if(isfinite(raw), raw, NULL) AS value
    FROM (
        SELECT
            day,
            unnest([
                'inventory_level', 'units_sold', 'units_ordered', 'demand_forecast',
                'price', 'discount', 'competitor_pricing'
            ]) AS column_name,
            unnest([
                inventory_level, units_sold, units_ordered, demand_forecast,
                price, discount, competitor_pricing
            ]) AS raw
        FROM inventory_lines
        WHERE day IS NOT NULL
    )
), compared AS (
    SELECT week_start, column_name, value, day >= week_start AS in_week
    FROM (SELECT DISTINCT date_trunc('week', day)::DATE AS week_start FROM cells)
    JOIN cells ON day >= week_start - 28 AND day < week_start + 7
), series AS (
    SELECT
        week_start, column_name,
        count(*) FILTER (in_week) AS row_count,
        count(*) FILTER (NOT in_week) AS baseline_rows,
        list(value ORDER BY value) FILTER (NOT in_week AND value IS NOT NULL) AS sorted
    FROM compared
    GROUP BY ALL
    HAVING baseline_rows > 0
), deciles AS (
    SELECT week_start, column_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] edges
    FROM series
), filled_bins AS (
    SELECT
        week_start, column_name,
        if(value IS NULL, 0, 1 + len([edge FOR edge IN edges IF edge < value])) AS bin,
        count(*) FILTER (in_week) AS now_rows,
        count(*) FILTER (NOT in_week) AS earlier_rows
    FROM compared
    JOIN deciles USING (week_start, column_name)
    GROUP BY 1, 2, 3
), shares AS (
    SELECT
        *,
        (coalesce(now_rows, 0) + 1) / (row_count + 11) AS now_share,
        (coalesce(earlier_rows, 0) + 1) / (baseline_rows + 11) AS earlier_share
    FROM (SELECT * EXCLUDE (sorted), unnest(range(11)) AS bin FROM series)
    LEFT JOIN filled_bins USING (week_start, column_name, bin)
)
SELECT
    week_start, column_name, row_count, baseline_rows,
    coalesce(sum(now_rows) FILTER (bin = 0), 0)::BIGINT AS missing_rows,
    sum((now_share - earlier_share) * ln(now_share / earlier_share)) AS drift
FROM shares
GROUP BY ALL
