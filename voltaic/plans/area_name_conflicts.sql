-- Area codes carrying more than one name across the raw energy tables.
WITH names AS (
    SELECT country_code, country_name FROM raw_indicators
    UNION
    SELECT country_code, country_name FROM raw_climate
    UNION
    SELECT country_code, country_name FROM raw_displacement
)
SELECT
    country_code,
    CAST(count(*) AS BIGINT) AS names,
    string_agg(country_name, ' | ' ORDER BY country_name) AS name_list
FROM names
WHERE country_name IS NOT NULL
GROUP BY country_code
HAVING count(*) > 1
