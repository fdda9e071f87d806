-- Every non-empty data line of the feed as text fields, with the reason to reject it.
-- uses: envelopes
WITH numbered AS (
    SELECT
        message_id, enqueued_at, file_name,
        (generate_subscripts(lines, 1) - 1)::INTEGER AS line_pos,
        unnest(lines) AS raw_text
    FROM envelopes
    WHERE usable
), split AS (
    SELECT *, [
        nullif(if(field ^@ '"', regexp_replace(field[2:], '"("?)', '\1', 'g'), field), '')
        FOR field IN regexp_extract_all(',' || raw_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM numbered
), headers AS (
    SELECT message_id, [
        CASE name
            WHEN 'date' THEN 'day'
            WHEN 'region' THEN 'store_region'
            WHEN 'catagory' THEN 'category'
            ELSE name
        END
        FOR name IN [translate(lower(field), ' /', '__') FOR field IN fields]
    ] AS names
    FROM split
    WHERE line_pos = 0
), named AS (
    SELECT
        message_id, line_pos, file_name, enqueued_at, raw_text,
        len(fields) = len(names) AS fits_header,
        fields[list_position(names, 'day')] AS date_text,
        fields[list_position(names, 'store_id')] AS store_id,
        fields[list_position(names, 'product_id')] AS product_id,
        fields[list_position(names, 'category')] AS category,
        fields[list_position(names, 'store_region')] AS store_region,
        fields[list_position(names, 'inventory_level')] AS inventory_level,
        fields[list_position(names, 'units_sold')] AS units_sold,
        fields[list_position(names, 'units_ordered')] AS units_ordered,
        fields[list_position(names, 'demand_forecast')] AS demand_forecast,
        fields[list_position(names, 'price')] AS price,
        fields[list_position(names, 'discount')] AS discount,
        fields[list_position(names, 'weather_condition')] AS weather_condition,
        fields[list_position(names, 'holiday_promotion')] AS holiday_promotion,
        fields[list_position(names, 'competitor_pricing')] AS competitor_pricing,
        fields[list_position(names, 'seasonality')] AS seasonality
    FROM split
    JOIN headers USING (message_id)
    WHERE line_pos > 0 AND raw_text <> ''
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE)
        WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_text, '%m/%d/%Y')::DATE
    END AS day,
    CASE
        WHEN NOT fits_header THEN 'field_count'
        WHEN day IS NULL THEN 'bad_date'
        WHEN store_id IS NULL OR product_id IS NULL THEN 'missing_id'
        WHEN false IN list_concat(
            [
                regexp_full_match(n, '-?\d+') AND try_cast(n AS BIGINT) IS NOT NULL
                FOR n IN [inventory_level, units_sold, units_ordered] IF n IS NOT NULL
            ],
            [
                regexp_full_match(n, '-?\d+') AND try_cast(n AS INTEGER) IS NOT NULL
                FOR n IN [discount, holiday_promotion] IF n IS NOT NULL
            ],
            [
                regexp_full_match(n, '-?\d+(\.\d+)?')
                FOR n IN [demand_forecast, price, competitor_pricing]
            ]
        ) THEN 'bad_number'
    END AS reason
FROM named
