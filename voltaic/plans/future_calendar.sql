-- Observed dates plus 730 days after each area's last date.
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
SELECT DISTINCT k.country_code, c.country_name, k.date AS forecast_date, TRUE AS is_historical
FROM kept_clim k
JOIN catalog c ON k.country_code = c.country_code
UNION ALL
SELECT c.country_code, c.country_name, CAST(c.last_date + INTERVAL (d) DAY AS DATE) AS forecast_date, FALSE AS is_historical
FROM catalog c, range(1, 731) r(d)
