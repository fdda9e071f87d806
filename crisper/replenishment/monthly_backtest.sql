-- Each month's reorder from earlier facts, against the month's sales.
-- uses: lots, perishable_lines
WITH outcomes AS (
    SELECT product_id, date_trunc('month', day)::DATE AS month_start, units_sold
    FROM perishable_lines
    WHERE units_sold IS NOT NULL
), plans AS (
    SELECT
        product_id, month_start,
        greatest(0, ceil(round(avg(units_sold) - avg(stock_quantity), 9)))::BIGINT
            AS recommended_reorder,
        recommended_reorder + avg(stock_quantity) AS supply
    FROM (SELECT DISTINCT product_id, month_start FROM outcomes)
    JOIN lots USING (product_id)
    JOIN perishable_lines USING (product_id)
    WHERE date_received < month_start AND day < month_start
    GROUP BY product_id, month_start
    HAVING count(units_sold) > 0 AND count(stock_quantity) > 0
)
SELECT
    plans.*,
    count(*) AS outcome_rows,
    sum(greatest(units_sold - supply, 0)) AS short_units,
    sum(greatest(supply - units_sold, 0)) AS surplus_units
FROM plans
JOIN outcomes USING (product_id, month_start)
GROUP BY ALL
