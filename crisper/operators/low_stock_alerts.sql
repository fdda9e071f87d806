-- The facts that are low on stock and at high risk.
-- uses: facts
SELECT * FROM facts WHERE stock_quantity < 50 AND predicted_waste_risk = 'High'
