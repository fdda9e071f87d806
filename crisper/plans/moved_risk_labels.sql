-- The fact counts that change when the newer weather file arrives.
-- uses: facts
WITH older_facts AS (
    SELECT
        product_id,
        date_received,
        CASE
            WHEN meantemp > 25 AND humidity > 80 THEN 'High'
            WHEN meantemp > 20 AND humidity > 70 THEN 'Medium'
            ELSE 'Low'
        END AS predicted_waste_risk
    FROM perishable_receipts
    JOIN perishable_lines USING (product_id)
    LEFT JOIN (
        SELECT * FROM clean_weather WHERE row_no <= (SELECT count(*) FROM weather_history)
    ) older ON older.day = date_received
)
SELECT
    product_id, date_received, predicted_waste_risk,
    count(*) FILTER (is_old) AS rows_before,
    count(*) FILTER (NOT is_old) AS rows_after
FROM (
    SELECT *, true AS is_old FROM older_facts
    UNION ALL BY NAME
    SELECT *, false AS is_old FROM facts
)
GROUP BY ALL
HAVING rows_before <> rows_after
