-- What the events of each day hold, as long as a day fits one file.
-- uses: inventory_chunks
SELECT day, row_count AS data_rows, units_sold, 1::BIGINT AS event_count FROM inventory_chunks
