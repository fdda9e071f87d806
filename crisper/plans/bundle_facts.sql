-- The fact entries of all usable handed-over bundles.
WITH repaired AS (
    SELECT bundle_id, regexp_replace(payload, '([^\\]"\s*:\s*)NaN', '\1null', 'g') AS payload
    FROM handover_bundles
), listed AS (
    SELECT bundle_id, CASE WHEN json_valid(payload) THEN payload -> '$.fact[*]' END AS entries
    FROM repaired
), entries AS (
    SELECT bundle_id, generate_subscripts(entries, 1)::INTEGER AS entry_no, unnest(entries) AS entry
    FROM listed
), fields AS (
    SELECT
        *,
        entry ->> 'Date_Received' AS date_text,
        try_cast(entry ->> 'Stock_Quantity' AS DOUBLE) AS stock,
        try_cast(entry ->> 'Units_Sold' AS DOUBLE) AS sold,
        try_cast(entry ->> 'Units Sold' AS DOUBLE) AS other_sold
    FROM entries
    WHERE json_type(entry) = 'OBJECT'
)
SELECT
    bundle_id,
    entry_no,
    nullif(entry ->> 'Product_ID', '') AS product_id,
    nullif(entry ->> 'Category', '') AS category,
    if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d'), try_cast(date_text AS DATE), NULL)
        AS date_received,
    CASE WHEN stock % 1 = 0 THEN stock END::BIGINT AS stock_quantity,
    CASE WHEN sold % 1 = 0 THEN sold WHEN other_sold % 1 = 0 THEN other_sold END::BIGINT
        AS units_sold,
    nullif(try_cast(entry ->> 'meantemp' AS DOUBLE), 'NaN') AS weather_temp,
    nullif(try_cast(entry ->> 'humidity' AS DOUBLE), 'NaN') AS weather_humidity
FROM fields
