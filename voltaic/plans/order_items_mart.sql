-- Order lines with order date, product details and supply cost.
WITH
stage_order_items AS (
    SELECT id AS order_item_id, order_id, sku AS product_id FROM raw_items
),
stage_orders AS (
    SELECT
        id AS order_id,
        store_id AS location_id,
        customer AS customer_id,
        CAST(subtotal AS BIGINT) AS subtotal_cents,
        CAST(tax_paid AS BIGINT) AS tax_paid_cents,
        CAST(order_total AS BIGINT) AS order_total_cents,
        CAST(CAST(subtotal AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS subtotal,
        CAST(CAST(tax_paid AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS tax_paid,
        CAST(CAST(order_total AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS order_total,
        CAST(ordered_at AS DATE) AS order_date
    FROM raw_orders
),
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
),
stage_supplies AS (
    SELECT
        md5(COALESCE(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
            || COALESCE(CAST(sku AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS supply_uuid,
        id AS supply_id,
        sku AS product_id,
        name AS supply_name,
        CAST(CAST(cost AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2)) AS supply_cost,
        perishable AS is_perishable_supply
    FROM raw_supplies
),
supply_costs AS (
    SELECT product_id, CAST(sum(supply_cost) AS DECIMAL(26,2)) AS supply_cost
    FROM stage_supplies
    GROUP BY product_id
),
order_items_mart AS (
    SELECT
        i.order_item_id,
        i.order_id,
        i.product_id,
        o.order_date,
        p.product_name,
        p.product_price,
        p.is_food_item,
        p.is_drink_item,
        c.supply_cost
    FROM stage_order_items i
    LEFT JOIN stage_orders o ON i.order_id = o.order_id
    LEFT JOIN stage_products p ON i.product_id = p.product_id
    LEFT JOIN supply_costs c ON i.product_id = c.product_id
)
SELECT * FROM order_items_mart
