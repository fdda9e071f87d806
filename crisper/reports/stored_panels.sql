-- The dashboard's panels per product and name, after the star schema and the bundles are stored.
-- uses: facts, bundle_facts, reorders, product_dimension
WITH stored_facts AS (
    SELECT product_id, stock_quantity, units_sold, weather_temp > 25 AND weather_humidity > 80 AS high
    FROM (FROM facts UNION ALL BY NAME FROM bundle_facts)
), bundled_names AS (
    SELECT unnest(CASE WHEN json_valid(payload) THEN payload -> '$.dim_products[*]' END) AS entry
    FROM (
        SELECT regexp_replace(payload, '([^\\]"\s*:\s*)NaN', '\1null', 'g') AS payload
        FROM handover_bundles
    )
), stored_names AS (
    SELECT product_id, product_name FROM product_dimension
    UNION ALL
    SELECT nullif(entry ->> 'Product_ID', ''), nullif(entry ->> 'Product_Name', '')
    FROM bundled_names
    WHERE json_type(entry) = 'OBJECT'
), shortfalls AS (
    SELECT product_id, round(avg(units_sold) - avg(stock_quantity), 9) AS shortfall
    FROM stored_facts
    WHERE product_id IS NOT NULL
    GROUP BY product_id
), panels AS (
    SELECT 'facts' AS panel, product_id, high, stock_quantity AS units FROM stored_facts
    UNION ALL
    SELECT 'alerts', product_id, high, stock_quantity
    FROM stored_facts
    WHERE high AND stock_quantity < 50
    UNION ALL
    SELECT 'reorders', product_id, false, recommended_reorder FROM reorders
    UNION ALL
    SELECT 'reorders', product_id, false, if(shortfall < 0, 0, ceil(shortfall))::BIGINT
    FROM shortfalls
)
SELECT
    panel, product_id, product_name,
    count(*) AS row_count,
    count(*) FILTER (high) AS high_risk_rows,
    coalesce(sum(units), 0)::BIGINT AS units
FROM panels
LEFT JOIN stored_names USING (product_id)
GROUP BY ALL
