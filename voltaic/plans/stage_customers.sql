-- Staged customers under the shop's column names.
WITH
stage_customers AS (
    SELECT id AS customer_id, name AS customer_name FROM raw_customers
)
SELECT * FROM stage_customers
