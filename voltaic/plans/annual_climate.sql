-- Annual climate per (area, year): plain means of the rounded monthly figures, total rain.
WITH
kept_clim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, city, date ORDER BY ingested_at, id) AS rn
        FROM raw_climate
        WHERE date IS NOT NULL)
    WHERE rn = 1
),
monthly_units AS (
    -- exact sums in units of 1e-15 of the values as written
    SELECT
        country_code,
        country_name,
        CAST(year(date) AS INTEGER) AS year,
        CAST(month(date) AS INTEGER) AS month,
        count(solar_irradiance_wm2) AS n_s, CAST(sum(CAST(CAST(solar_irradiance_wm2 AS VARCHAR) AS DECIMAL(38,15))) * 1000000000000000 AS HUGEINT) AS u_s,
        count(max_temp_c) AS n_t, CAST(sum(CAST(CAST(max_temp_c AS VARCHAR) AS DECIMAL(38,15))) * 1000000000000000 AS HUGEINT) AS u_t,
        count(precipitation_mm) AS n_r, CAST(sum(CAST(CAST(precipitation_mm AS VARCHAR) AS DECIMAL(38,15))) * 1000000000000000 AS HUGEINT) AS u_r,
        count(wind_speed_ms) AS n_w, CAST(sum(CAST(CAST(wind_speed_ms AS VARCHAR) AS DECIMAL(38,15))) * 1000000000000000 AS HUGEINT) AS u_w,
        count(*) AS days_recorded
    FROM kept_clim
    GROUP BY ALL
),
monthly AS (
    -- monthly figures in hundredths, rounded half away from zero
    SELECT
        country_code,
        country_name,
        year,
        month,
        CASE WHEN n_s > 0 THEN ((CASE WHEN (u_s) < 0 THEN -1 ELSE 1 END) * ((2 * abs(u_s) + (n_s * 10000000000000)) // (2 * (n_s * 10000000000000)))) END AS c_solar,
        CASE WHEN n_t > 0 THEN ((CASE WHEN (u_t) < 0 THEN -1 ELSE 1 END) * ((2 * abs(u_t) + (n_t * 10000000000000)) // (2 * (n_t * 10000000000000)))) END AS c_temp,
        CASE WHEN n_r > 0 THEN ((CASE WHEN (u_r) < 0 THEN -1 ELSE 1 END) * ((2 * abs(u_r) + (10000000000000)) // (2 * (10000000000000)))) END AS c_rain,
        CASE WHEN n_w > 0 THEN ((CASE WHEN (u_w) < 0 THEN -1 ELSE 1 END) * ((2 * abs(u_w) + (n_w * 10000000000000)) // (2 * (n_w * 10000000000000)))) END AS c_wind,
        days_recorded
    FROM monthly_units
),
annual AS (
    SELECT
        country_code,
        year,
        sum(c_solar) AS s_solar, count(c_solar) AS n_solar,
        sum(c_temp) AS s_temp, count(c_temp) AS n_temp,
        sum(c_rain) AS s_rain, count(c_rain) AS n_rain,
        sum(c_wind) AS s_wind, count(c_wind) AS n_wind
    FROM monthly
    GROUP BY country_code, year
)
SELECT
    country_code,
    CAST(year AS INTEGER) AS year,
    CASE WHEN n_solar > 0 THEN CAST(s_solar AS DOUBLE) / (100.0 * n_solar) END AS annual_avg_solar,
    CASE WHEN n_temp > 0 THEN CAST(s_temp AS DOUBLE) / (100.0 * n_temp) END AS annual_avg_temp,
    CASE WHEN n_rain > 0 THEN CAST(s_rain AS DOUBLE) / 100.0 END AS annual_precipitation,
    CASE WHEN n_wind > 0 THEN CAST(s_wind AS DOUBLE) / (100.0 * n_wind) END AS annual_avg_wind
FROM annual
