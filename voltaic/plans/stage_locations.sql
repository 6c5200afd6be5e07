-- Staged stores with the opening date truncated to a day.
WITH
stage_locations AS (
    SELECT
        id AS location_id,
        name AS location_name,
        CAST(tax_rate AS DOUBLE) AS tax_rate,
        CAST(opened_at AS DATE) AS opened_date
    FROM raw_stores
)
SELECT * FROM stage_locations
