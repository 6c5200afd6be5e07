-- Staged orders with cents, exact dollars and the calendar date.
WITH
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
)
SELECT * FROM stage_orders
