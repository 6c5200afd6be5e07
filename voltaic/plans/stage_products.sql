-- Staged products with dollars and exact food and drink flags.
WITH
stage_products AS (
    SELECT
        sku AS product_id,
        name AS product_name,
        type AS product_type,
        description AS product_description,
        CAST(CAST(price AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS product_price,
        COALESCE(type = 'jaffle', FALSE) AS is_food_item,
        COALESCE(type = 'beverage', FALSE) AS is_drink_item
    FROM raw_products
)
SELECT * FROM stage_products
