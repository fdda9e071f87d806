-- The value of received stock per category, month and risk.
-- uses: perishable_receipts, day_weather
WITH priced AS (
    SELECT
        *,
        regexp_replace(unit_price, '[$, ]', '', 'g') AS bare,
        if(regexp_full_match(bare, '\d{1,12}(\.\d\d?)?'), bare, NULL)::DECIMAL(19, 2) AS price
    FROM perishable_receipts
)
SELECT
    category,
    date_trunc('month', date_received)::DATE AS month_start,
    coalesce(predicted_waste_risk, 'Low') AS predicted_waste_risk,
    count(*) AS receipt_rows,
    count(*) - count(price) AS unpriced_rows,
    coalesce(sum(stock_quantity), 0)::BIGINT AS stock_units,
    coalesce(sum(stock_quantity * price), 0)::DECIMAL(38, 2) AS stock_value
FROM priced
LEFT JOIN day_weather ON day = date_received
GROUP BY ALL
