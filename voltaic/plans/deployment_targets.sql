-- Latest scored year per area, ranked over all areas, tiered.
WITH
kept_ind AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, indicator_code, year ORDER BY ingested_at, id) AS rn
        FROM raw_indicators)
    WHERE rn = 1
),
kept_clim AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, city, date ORDER BY ingested_at, id) AS rn
        FROM raw_climate
        WHERE date IS NOT NULL)
    WHERE rn = 1
),
kept_disp AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, year ORDER BY ingested_at, id) AS rn
        FROM raw_displacement
        WHERE year IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT * FROM raw_displacement WHERE year IS NULL
),
access AS (
    SELECT
        country_code,
        country_name,
        CAST(year AS INTEGER) AS year,
        CAST(max(CASE WHEN indicator_code = 'EG.ELC.ACCS.ZS' THEN value END) AS DOUBLE) AS electricity_access_pct,
        CAST(max(CASE WHEN indicator_code = 'SI.POV.DDAY' THEN value END) AS DOUBLE) AS poverty_rate,
        CAST(max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END) AS DOUBLE) AS population,
        CAST(max(CASE WHEN indicator_code = 'NY.GDP.PCAP.CD' THEN value END) AS DOUBLE) AS gdp_per_capita
    FROM kept_ind
    WHERE indicator_code IN ('EG.ELC.ACCS.ZS', 'SI.POV.DDAY', 'SP.POP.TOTL', 'NY.GDP.PCAP.CD')
    GROUP BY country_code, country_name, year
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
),
pop AS (
    SELECT country_code, year, max(value) AS population
    FROM kept_ind
    WHERE indicator_code = 'SP.POP.TOTL'
    GROUP BY country_code, year
),
rates AS (
    -- displacement_rate_pct in units of 1e-4: 100 * total / population, rounded half away from zero
    SELECT
        d.country_code,
        d.country_name,
        CAST(d.year AS INTEGER) AS year,
        d.refugees, d.asylum_seekers, d.idps, d.stateless, d.total_displaced,
        CASE
            WHEN d.year IS NULL OR p.population IS NULL OR p.population = 0 THEN NULL
            ELSE (CASE WHEN ((CAST(d.total_displaced AS HUGEINT) * 1000000000000) < 0) <> (CAST(CAST(CAST(p.population AS VARCHAR) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs((CAST(d.total_displaced AS HUGEINT) * 1000000000000)) + abs(CAST(CAST(CAST(p.population AS VARCHAR) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))) // (2 * abs(CAST(CAST(CAST(p.population AS VARCHAR) AS DECIMAL(38,6)) * 1000000 AS HUGEINT))))
        END AS q4
    FROM kept_disp d
    LEFT JOIN pop p ON d.country_code = p.country_code AND d.year = p.year
),
panel AS (
    SELECT
        a.*,
        an.s_solar, an.n_solar, an.s_temp, an.n_temp, an.s_rain, an.n_rain, an.s_wind, an.n_wind,
        r.total_displaced, r.q4
    FROM access a
    LEFT JOIN annual an ON a.country_code = an.country_code AND a.year = an.year
    LEFT JOIN (SELECT * FROM rates WHERE year IS NOT NULL) r ON a.country_code = r.country_code AND a.year = r.year
),
parts AS (
    -- component scores in hundredths
    SELECT
        *,
        CAST(round(100 - COALESCE(CAST(CAST(electricity_access_pct AS VARCHAR) AS DECIMAL(38,18)), 0), 2) * 100 AS HUGEINT) AS e_c,
        (CASE WHEN n_temp > 0 THEN 30 * s_temp - 60000 * n_temp ELSE 15000 END)
            + (50000 - least(CASE WHEN n_rain > 0 THEN s_rain ELSE 50000 END, 50000))
              * (CASE WHEN n_temp > 0 THEN n_temp ELSE 1 END) AS c_num,
        1000 * (CASE WHEN n_temp > 0 THEN n_temp ELSE 1 END) AS c_den,
        least(10000, CASE WHEN q4 IS NULL THEN 0 ELSE (2 * q4 + 10) // 20 END) AS d_c,
        CASE WHEN n_solar > 0 THEN least(10000, (2 * s_solar + 3 * n_solar) // (6 * n_solar)) ELSE 0 END AS s_c
    FROM panel
),
parts2 AS (
    SELECT
        *,
        (2 * greatest(0, least(c_num, 100 * c_den)) * 100 + c_den) // (2 * c_den) AS cc
    FROM parts
),
scores AS (
    SELECT
        country_code,
        country_name,
        year,
        electricity_access_pct,
        poverty_rate,
        population,
        gdp_per_capita,
        CASE WHEN n_solar > 0 THEN CAST(s_solar AS DOUBLE) / (100.0 * n_solar) END AS annual_avg_solar,
        CASE WHEN n_temp > 0 THEN CAST(s_temp AS DOUBLE) / (100.0 * n_temp) END AS annual_avg_temp,
        CASE WHEN n_rain > 0 THEN CAST(s_rain AS DOUBLE) / 100.0 END AS annual_precipitation,
        CASE WHEN n_wind > 0 THEN CAST(s_wind AS DOUBLE) / (100.0 * n_wind) END AS annual_avg_wind,
        CAST(total_displaced AS BIGINT) AS total_displaced,
        CAST(q4 AS DOUBLE) / 10000.0 AS displacement_rate_pct,
        CAST(e_c AS DOUBLE) / 100.0 AS energy_vulnerability_score,
        CAST(cc AS DOUBLE) / 100.0 AS climate_stress_score,
        CAST(d_c AS DOUBLE) / 100.0 AS displacement_pressure_score,
        CAST(s_c AS DOUBLE) / 100.0 AS solar_opportunity_score,
        CAST(((CASE WHEN (4 * e_c + 3 * cc + 2 * d_c + (10000 - s_c)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(4 * e_c + 3 * cc + 2 * d_c + (10000 - s_c)) + (10)) // (2 * (10)))) AS DOUBLE) / 100.0 AS resilience_priority_score
    FROM parts2
),
latest AS (
    SELECT s.*
    FROM scores s
    JOIN (SELECT country_code, max(year) AS max_year FROM scores GROUP BY country_code) m
      ON s.country_code = m.country_code AND s.year = m.max_year
),
targets AS (
    SELECT
        country_code, country_name, year, electricity_access_pct, poverty_rate, population, gdp_per_capita,
        annual_avg_solar, annual_avg_temp, annual_precipitation, total_displaced, displacement_rate_pct,
        energy_vulnerability_score, climate_stress_score, displacement_pressure_score, solar_opportunity_score,
        resilience_priority_score,
        CAST(rank() OVER (ORDER BY resilience_priority_score DESC) AS INTEGER) AS deployment_priority_rank,
        CASE
            WHEN resilience_priority_score >= 70 THEN 'CRITICAL'
            WHEN resilience_priority_score >= 50 THEN 'HIGH'
            WHEN resilience_priority_score >= 30 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS priority_tier
    FROM latest
)
SELECT * FROM targets
