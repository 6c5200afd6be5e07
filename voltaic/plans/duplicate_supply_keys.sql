-- Surrogate supply keys held by more than one row.
WITH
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
)
SELECT
    supply_uuid,
    min(supply_id) AS supply_id,
    min(product_id) AS product_id,
    CAST(count(*) AS BIGINT) AS copies
FROM stage_supplies
WHERE supply_uuid IS NOT NULL
GROUP BY supply_uuid
HAVING count(*) > 1
