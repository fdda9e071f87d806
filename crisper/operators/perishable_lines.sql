-- The dated inventory lines of perishable goods.
-- uses: inventory_lines
SELECT * FROM inventory_lines WHERE perishable AND day IS NOT NULL
