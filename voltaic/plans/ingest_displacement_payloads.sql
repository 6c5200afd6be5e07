-- Yearly counts from usable responses whose keys the displacement table lacks.
WITH
base AS (
    SELECT
        *,
        COALESCE(http_status = 200, FALSE) AS http_ok,
        COALESCE(json_valid(body), FALSE) AS valid
    FROM payloads
),
shaped AS (
    SELECT
        *,
        CASE WHEN valid THEN json_type(body) END AS top,
        CASE WHEN valid AND json_type(body) = 'ARRAY' THEN json_type(body, '$[1]') END AS second_type
    FROM base
),
lists AS (
    SELECT
        *,
        CASE WHEN source = 'indicators' AND second_type = 'ARRAY' THEN json_extract(body, '$[1][*]') END AS ind_recs,
        CASE WHEN source = 'weather' AND top = 'OBJECT' THEN json_extract(body, '$.daily.time[*]') END AS times,
        CASE WHEN source = 'displacement' AND top = 'OBJECT' THEN COALESCE(CASE WHEN json_type(body, '$.items') = 'ARRAY' AND json_array_length(body, '$.items') > 0 THEN json_extract(body, '$.items[*]') END, CASE WHEN json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0 THEN json_extract(body, '$.data[*]') END, CASE WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0 THEN json_extract(body, '$.results[*]') END, CASE WHEN json_type(body, '$.population') = 'ARRAY' AND json_array_length(body, '$.population') > 0 THEN json_extract(body, '$.population[*]') END) END AS disp_recs
    FROM shaped
),
judged AS (
    SELECT
        *,
        CASE
            WHEN source = 'indicators' THEN top = 'ARRAY' AND (
                second_type IS NULL OR second_type = 'NULL' OR (
                    second_type = 'ARRAY' AND COALESCE(list_bool_and(list_transform(ind_recs, lambda r:
                        COALESCE(regexp_full_match(json_extract_string(r, '$.date'), '[0-9]+')
                                 AND TRY_CAST(json_extract_string(r, '$.date') AS INTEGER) IS NOT NULL, FALSE))), TRUE)))
            WHEN source = 'weather' THEN top = 'OBJECT'
            WHEN source = 'displacement' THEN top = 'OBJECT' AND (disp_recs IS NULL OR COALESCE(list_bool_and(list_transform(disp_recs, lambda r:
                (json_extract(r, '$.refugees') IS NULL OR json_type(json_extract(r, '$.refugees')) = 'NULL' OR (json_type(json_extract(r, '$.refugees')) = 'VARCHAR' AND (json_extract_string(r, '$.refugees') = '' OR (regexp_full_match(json_extract_string(r, '$.refugees'), '[0-9]+') AND TRY_CAST(json_extract_string(r, '$.refugees') AS BIGINT) IS NOT NULL))) OR (json_type(json_extract(r, '$.refugees')) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(r, '$.refugees') AS BIGINT) IS NOT NULL)) AND (json_extract(r, '$.asylum_seekers') IS NULL OR json_type(json_extract(r, '$.asylum_seekers')) = 'NULL' OR (json_type(json_extract(r, '$.asylum_seekers')) = 'VARCHAR' AND (json_extract_string(r, '$.asylum_seekers') = '' OR (regexp_full_match(json_extract_string(r, '$.asylum_seekers'), '[0-9]+') AND TRY_CAST(json_extract_string(r, '$.asylum_seekers') AS BIGINT) IS NOT NULL))) OR (json_type(json_extract(r, '$.asylum_seekers')) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(r, '$.asylum_seekers') AS BIGINT) IS NOT NULL)) AND (json_extract(r, '$.idps') IS NULL OR json_type(json_extract(r, '$.idps')) = 'NULL' OR (json_type(json_extract(r, '$.idps')) = 'VARCHAR' AND (json_extract_string(r, '$.idps') = '' OR (regexp_full_match(json_extract_string(r, '$.idps'), '[0-9]+') AND TRY_CAST(json_extract_string(r, '$.idps') AS BIGINT) IS NOT NULL))) OR (json_type(json_extract(r, '$.idps')) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(r, '$.idps') AS BIGINT) IS NOT NULL)) AND (json_extract(r, '$.stateless') IS NULL OR json_type(json_extract(r, '$.stateless')) = 'NULL' OR (json_type(json_extract(r, '$.stateless')) = 'VARCHAR' AND (json_extract_string(r, '$.stateless') = '' OR (regexp_full_match(json_extract_string(r, '$.stateless'), '[0-9]+') AND TRY_CAST(json_extract_string(r, '$.stateless') AS BIGINT) IS NOT NULL))) OR (json_type(json_extract(r, '$.stateless')) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(r, '$.stateless') AS BIGINT) IS NOT NULL)))), TRUE))
            ELSE FALSE
        END AS shape_ok,
        CASE
            WHEN source = 'indicators' THEN len(list_filter(COALESCE(ind_recs, []), lambda r: TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) IS NOT NULL))
            WHEN source = 'weather' THEN len(list_filter(COALESCE(times, []), lambda x: TRY_CAST(json_extract_string(x, '$') AS DATE) IS NOT NULL))
            WHEN source = 'displacement' THEN len(list_filter(COALESCE(disp_recs, []), lambda r: TRY_CAST(json_extract_string(r, '$.year') AS INTEGER) IS NOT NULL))
        END AS n_rows
    FROM lists
),
classified AS (
    SELECT
        *,
        CASE
            WHEN NOT http_ok THEN 'http_error'
            WHEN body IS NULL OR NOT COALESCE(shape_ok, FALSE) THEN 'malformed'
            WHEN n_rows = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM judged
),
d_rows AS (
    SELECT
        payload_id, landed_at, pos, country_code, country_name,
        TRY_CAST(json_extract_string(r, '$.year') AS INTEGER) AS year,
        CASE WHEN json_extract(r, '$.refugees') IS NULL OR json_type(json_extract(r, '$.refugees')) = 'NULL' OR json_extract_string(r, '$.refugees') = '' THEN 0 ELSE CAST(json_extract_string(r, '$.refugees') AS BIGINT) END AS refugees,
        CASE WHEN json_extract(r, '$.asylum_seekers') IS NULL OR json_type(json_extract(r, '$.asylum_seekers')) = 'NULL' OR json_extract_string(r, '$.asylum_seekers') = '' THEN 0 ELSE CAST(json_extract_string(r, '$.asylum_seekers') AS BIGINT) END AS asylum_seekers,
        CASE WHEN json_extract(r, '$.idps') IS NULL OR json_type(json_extract(r, '$.idps')) = 'NULL' OR json_extract_string(r, '$.idps') = '' THEN 0 ELSE CAST(json_extract_string(r, '$.idps') AS BIGINT) END AS idps,
        CASE WHEN json_extract(r, '$.stateless') IS NULL OR json_type(json_extract(r, '$.stateless')) = 'NULL' OR json_extract_string(r, '$.stateless') = '' THEN 0 ELSE CAST(json_extract_string(r, '$.stateless') AS BIGINT) END AS stateless
    FROM (SELECT *, disp_recs[pos] AS r FROM (
              SELECT *, unnest(range(1, len(disp_recs) + 1)) AS pos FROM classified
              WHERE source = 'displacement' AND status IN ('ok', 'empty')))
),
d_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code, year ORDER BY landed_at, payload_id, pos) AS rn
        FROM d_rows WHERE year IS NOT NULL)
    WHERE rn = 1
)
SELECT
    country_code, country_name, year,
    CAST(refugees AS BIGINT) AS refugees,
    CAST(asylum_seekers AS BIGINT) AS asylum_seekers,
    CAST(idps AS BIGINT) AS idps,
    CAST(stateless AS BIGINT) AS stateless,
    CAST(refugees + asylum_seekers + idps + stateless AS BIGINT) AS total_displaced
FROM d_first f
WHERE NOT EXISTS (
    SELECT 1 FROM raw_displacement r WHERE r.country_code = f.country_code AND r.year = f.year)
