-- Natural keys of the raw energy tables held by more than one row.
SELECT
    'raw_indicators' AS table_name,
    country_code || '|' || indicator_code || '|' || CAST(year AS VARCHAR) AS key_text,
    CAST(count(*) AS BIGINT) AS copies,
    CAST(count(DISTINCT (country_name, indicator_name, value)) AS BIGINT) AS versions
FROM raw_indicators
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
GROUP BY country_code, indicator_code, year
HAVING count(*) > 1
UNION ALL
SELECT
    'raw_climate',
    country_code || '|' || city || '|' || strftime(date, '%Y-%m-%d'),
    CAST(count(*) AS BIGINT),
    CAST(count(DISTINCT (country_name, solar_irradiance_wm2, max_temp_c, precipitation_mm, wind_speed_ms)) AS BIGINT)
FROM raw_climate
WHERE country_code IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL
GROUP BY country_code, city, date
HAVING count(*) > 1
UNION ALL
SELECT
    'raw_displacement',
    country_code || '|' || CAST(year AS VARCHAR),
    CAST(count(*) AS BIGINT),
    CAST(count(DISTINCT (country_name, refugees, asylum_seekers, idps, stateless, total_displaced)) AS BIGINT)
FROM raw_displacement
WHERE country_code IS NOT NULL AND year IS NOT NULL
GROUP BY country_code, year
HAVING count(*) > 1
