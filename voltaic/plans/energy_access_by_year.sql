-- Indicator panel: one row per (area, name, year) of first-loaded indicator values.
WITH
kept_ind AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY country_code, indicator_code, year ORDER BY ingested_at, id) AS rn
        FROM raw_indicators)
    WHERE rn = 1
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
)
SELECT * FROM access
