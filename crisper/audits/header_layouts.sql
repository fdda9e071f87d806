-- Each header of the feed, normalized, with the fact columns that it has.
-- uses: envelopes
WITH headers AS (
    SELECT
        lines[1] AS header,
        count(*) AS messages,
        string_split(header, ',') AS names,
        MAP {
            'Catagory': 'Category', 'Product ID': 'Product_ID', 'Stock Quantity': 'Stock_Quantity',
            'Units Sold': 'Units_Sold', 'Date': 'Date_Received'
        } AS renames
    FROM envelopes
    WHERE usable
    GROUP BY header
), renamed AS (
    SELECT
        *,
        [if(NOT list_contains(names, renames[name]), renames[name], name) FOR name IN names] AS kept
    FROM headers
)
SELECT
    header,
    messages,
    array_to_string(kept, ',') AS normalized,
    coalesce(array_to_string([
        name
        FOR name IN [
            'Product_ID', 'Category', 'Stock_Quantity', 'Units_Sold', 'meantemp', 'humidity',
            'Date_Received'
        ]
        IF list_contains(kept, name)
    ], ','), '') AS available
FROM renamed
