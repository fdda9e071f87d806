-- Each day on which the lot of a fact was received.
-- uses: facts
SELECT DISTINCT date_received AS day, date_received::VARCHAR AS day_text
FROM facts
WHERE date_received IS NOT NULL
