-- Staged order lines under the shop's column names.
WITH
stage_order_items AS (
    SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_items
)
SELECT * FROM stage_order_items
