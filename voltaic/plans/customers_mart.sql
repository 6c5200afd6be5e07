-- One row per customer row with lifetime figures and type.
WITH
stage_customers AS (
    SELECT id AS customer_id, name AS customer_name FROM raw_customers
),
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
stage_locations AS (
    SELECT
        id AS location_id,
        name AS location_name,
        CAST(tax_rate AS DOUBLE) AS tax_rate,
        CAST(opened_at AS DATE) AS opened_date
    FROM raw_stores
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
),
summary AS (
    SELECT
        order_id,
        CAST(sum(supply_cost) AS DECIMAL(26,2)) AS order_cost,
        CAST(sum(product_price) AS DECIMAL(26,2)) AS order_items_subtotal,
        CAST(count(*) FILTER (WHERE is_food_item) AS BIGINT) AS count_food_items,
        CAST(count(*) FILTER (WHERE is_drink_item) AS BIGINT) AS count_drink_items,
        CAST(count(order_item_id) AS BIGINT) AS count_order_items
    FROM order_items_mart
    GROUP BY order_id
),
orders_mart AS (
    SELECT
        o.*,
        s.order_cost,
        s.order_items_subtotal,
        s.count_food_items,
        s.count_drink_items,
        s.count_order_items,
        s.count_food_items > 0 AS is_food_order,
        s.count_drink_items > 0 AS is_drink_order,
        CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS INTEGER) AS customer_order_number
    FROM stage_orders o
    LEFT JOIN summary s ON o.order_id = s.order_id
),
lifetime AS (
    SELECT
        customer_id,
        CAST(count(DISTINCT order_id) AS BIGINT) AS count_lifetime_orders,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        CAST(sum(subtotal) AS DECIMAL(26,2)) AS lifetime_spend_pretax,
        CAST(sum(tax_paid) AS DECIMAL(26,2)) AS lifetime_tax_paid,
        CAST(sum(order_total) AS DECIMAL(26,2)) AS lifetime_spend
    FROM orders_mart
    GROUP BY customer_id
),
customers_mart AS (
    SELECT
        c.customer_id,
        c.customer_name,
        l.count_lifetime_orders,
        l.first_order_date,
        l.last_order_date,
        l.lifetime_spend_pretax,
        l.lifetime_tax_paid,
        l.lifetime_spend,
        CASE WHEN l.count_lifetime_orders > 1 THEN 'returning' ELSE 'new' END AS customer_type
    FROM stage_customers c
    LEFT JOIN lifetime l ON c.customer_id = l.customer_id
)
SELECT * FROM customers_mart
