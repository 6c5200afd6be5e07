-- One row per area: display name, first and last date, distinct dates and rows.
WITH
kept_clim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, city, date ORDER BY ingested_at, id) AS rn
        FROM raw_climate
        WHERE date IS NOT NULL)
    WHERE rn = 1
),
catalog AS (
    SELECT
        country_code,
        arg_min(country_name, (date, country_name)) AS country_name,
        min(date) AS first_date,
        max(date) AS last_date,
        CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates,
        CAST(count(*) AS BIGINT) AS row_count
    FROM kept_clim
    GROUP BY country_code
)
SELECT * FROM catalog
