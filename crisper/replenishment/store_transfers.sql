-- Spare units matched with missing units per day, region and product.
-- uses: daily_rows
WITH balances AS (
    SELECT
        day, store_region, product_id, store_id,
        inventory_level - units_sold - greatest(ceil(demand_forecast), 0)::BIGINT AS balance
    FROM daily_rows
    WHERE perishable AND isfinite(demand_forecast) AND units_sold BETWEEN 0 AND inventory_level
), queued AS (
    SELECT
        *,
        sum(abs(balance)) OVER (
            PARTITION BY day, store_region, product_id, sign(balance)
            ORDER BY abs(balance) DESC, store_id
        ) AS high,
        high - abs(balance) AS low
    FROM balances
)
SELECT
    day, product_id, giver.store_id AS from_store, taker.store_id AS to_store, store_region,
    (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS units
FROM queued giver
JOIN queued taker USING (day, store_region, product_id)
WHERE giver.balance > 0 AND taker.balance < 0 AND units > 0
