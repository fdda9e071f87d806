-- The facts with the feed as the inventory.
-- uses: lots, current_feed_rows
SELECT lots.*, units_sold FROM lots JOIN current_feed_rows USING (product_id) WHERE perishable
