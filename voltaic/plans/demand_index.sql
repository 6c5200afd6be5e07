-- Daily demand proxy per station-day; missing temperatures take the overall mean.
WITH
kept_clim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, city, date ORDER BY ingested_at, id) AS rn
        FROM raw_climate
        WHERE date IS NOT NULL)
    WHERE rn = 1
)
SELECT
    country_code,
    country_name,
    city,
    date,
    CAST(
        1.5 * COALESCE(max_temp_c, (SELECT avg(max_temp_c) FROM kept_clim))
        + 0.3 * (100 - least(greatest(COALESCE(solar_irradiance_wm2, 0), 0), 100))
        + 0.2 * (50 - least(greatest(COALESCE(precipitation_mm, 0), 0), 50))
    AS DOUBLE) AS demand_index
FROM kept_clim
