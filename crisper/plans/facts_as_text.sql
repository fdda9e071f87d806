-- The facts as text, with blanks for missing values.
-- uses: facts
SELECT coalesce(COLUMNS('(.*)')::VARCHAR, '') AS "\1" FROM facts
