-- Unrounded monthly climate per area name.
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
    country_name,
    CAST(date_trunc('month', date) AS DATE) AS month_start,
    CAST(avg(max_temp_c) AS DOUBLE) AS avg_temp,
    CAST(avg(solar_irradiance_wm2) AS DOUBLE) AS avg_solar,
    CAST(COALESCE(sum(precipitation_mm), 0) AS DOUBLE) AS total_rain
FROM kept_clim
GROUP BY country_name, date_trunc('month', date)
