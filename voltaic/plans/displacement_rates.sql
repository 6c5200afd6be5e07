-- Displacement counts with the displaced share of the population (4 places, half away from zero).
WITH
kept_ind AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, indicator_code, year ORDER BY ingested_at, id) AS rn
        FROM raw_indicators)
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
)
SELECT
    country_code,
    country_name,
    year,
    CAST(refugees AS BIGINT) AS refugees,
    CAST(asylum_seekers AS BIGINT) AS asylum_seekers,
    CAST(idps AS BIGINT) AS idps,
    CAST(stateless AS BIGINT) AS stateless,
    CAST(total_displaced AS BIGINT) AS total_displaced,
    CAST(q4 AS DOUBLE) / 10000.0 AS displacement_rate_pct
FROM rates
