-- Every inventory line, with nulls for missing values and its day parsed.
SELECT
    * REPLACE (
        nullif(store_id, '') AS store_id,
        nullif(product_id, '') AS product_id,
        nullif(category, '') AS category,
        nullif(store_region, '') AS store_region,
        if(isnan(demand_forecast), NULL, demand_forecast) AS demand_forecast,
        if(isnan(price), NULL, price) AS price,
        nullif(weather_condition, '') AS weather_condition,
        if(isnan(competitor_pricing), NULL, competitor_pricing) AS competitor_pricing,
        nullif(seasonality, '') AS seasonality
    ),
    CASE
        WHEN regexp_full_match(inventory_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(inventory_date AS DATE)
        WHEN regexp_full_match(inventory_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(inventory_date, '%m/%d/%Y')::DATE
    END AS day,
    category IN ('Fruits & Vegetables', 'Dairy', 'Seafood', 'Groceries') AS perishable
FROM store_inventory
