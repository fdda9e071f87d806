-- Perishable stock per spell of hot, humid days and category.
-- uses: daily_rows, day_weather
WITH hot AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INTEGER AS run
    FROM day_weather
    WHERE predicted_waste_risk = 'High'
), spells AS (
    SELECT min(day) AS spell_start, max(day) AS spell_end FROM hot GROUP BY run
)
SELECT
    spell_start, category, spell_end,
    count(DISTINCT store_id) AS stores,
    count(DISTINCT product_id) AS products,
    coalesce(sum(inventory_level), 0)::BIGINT AS stock_unit_days,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM daily_rows
JOIN spells ON day BETWEEN spell_start AND spell_end
WHERE perishable
GROUP BY ALL
