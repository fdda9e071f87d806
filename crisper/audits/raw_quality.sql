-- The failed rows of each check on the raw inputs.
-- uses: receipt_lines, keyed_lines, daily_rows, dated_weather
WITH counted AS (
    SELECT 'sales' AS dataset, count(*) AS rows_checked, MAP {
        'id_missing': count(*) FILTER (product_id IS NULL),
        'stock_missing': count(*) FILTER (stock_quantity IS NULL),
        'stock_negative': count(*) FILTER (stock_quantity < 0),
        'date_unreadable': count(*) FILTER (date_received IS NULL)
    } AS failures
    FROM receipt_lines
    UNION ALL
    SELECT 'inventory', count(*), MAP {
        'id_missing': count(*) FILTER (store_id IS NULL OR product_id IS NULL),
        'date_unreadable': count(*) FILTER (day IS NULL),
        'sold_negative': count(*) FILTER (units_sold < 0),
        'sold_above_level': count(*) FILTER (units_sold > inventory_level),
        'key_repeated': (SELECT count(*) FROM keyed_lines) - (SELECT count(*) FROM daily_rows)
    }
    FROM inventory_lines
    UNION ALL
    SELECT 'weather', count(*), MAP {
        'date_unreadable': count(*) FILTER (day IS NULL),
        'reading_missing': count(*) FILTER (meantemp IS NULL OR humidity IS NULL),
        'humidity_range': count(*) FILTER (humidity < 0 OR humidity > 100)
    }
    FROM dated_weather
    UNION ALL
    SELECT 'promotions', count(*), MAP {
        'tenure_missing': count(*) FILTER (card_tenure IS NULL OR isnan(card_tenure)),
        'resp_invalid': count(*) FILTER (resp NOT IN (0, 1))
    }
    FROM promo_customers
)
SELECT *, failed_rows = 0 AS passed
FROM (
    SELECT
        dataset, unnest(map_keys(failures)) AS check_name,
        rows_checked, unnest(map_values(failures)) AS failed_rows
    FROM counted
)
