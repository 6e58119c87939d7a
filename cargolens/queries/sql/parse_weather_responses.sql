SELECT
    response_id,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    document IS NOT NULL AS ok,
    CASE
        WHEN json_type(document, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (document ->> '$.main.temp')::DOUBLE
    END AS temp,
    CASE
        WHEN json_type(document, '$.main.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (document ->> '$.main.humidity')::DOUBLE
    END AS humidity,
    CASE
        WHEN json_type(document, '$.weather[0].main') = 'VARCHAR'
        THEN document ->> '$.weather[0].main'
    END AS weather
FROM (
    SELECT
        *,
        CASE
            WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body
        END AS document
    FROM weather_responses
)
