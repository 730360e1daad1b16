-- Raw delay records with the region test, the quarantine check and typed fields (DuckDB dialect).
-- Shared opening of the reference SQL for every job over cleaned or kept region rows.
WITH checked AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(trim(start_stanox), '[0-9]+') THEN TRY_CAST(trim(start_stanox) AS BIGINT) END AS s_num,
        CASE WHEN regexp_full_match(trim(end_stanox), '[0-9]+') THEN TRY_CAST(trim(end_stanox) AS BIGINT) END AS e_num,
        (start_stanox IS NOT NULL AND NOT regexp_full_match(start_stanox, '\s*') AND NOT regexp_full_match(trim(start_stanox), '[0-9]+'))
          OR (end_stanox IS NOT NULL AND NOT regexp_full_match(end_stanox, '\s*') AND NOT regexp_full_match(trim(end_stanox), '[0-9]+')) AS bad_code,
        CASE WHEN regexp_full_match(origin_departure_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}') THEN
            TRY_CAST(printf('%04d-%02d-%02d',
                CASE WHEN CAST(substr(origin_departure_date, 8, 2) AS INT) >= 70 THEN 1900 ELSE 2000 END + CAST(substr(origin_departure_date, 8, 2) AS INT),
                list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(origin_departure_date, 4, 3))),
                CAST(substr(origin_departure_date, 1, 2) AS INT)) AS DATE)
        END AS dep_date,
        (pfpi_minutes IS NULL OR regexp_full_match(pfpi_minutes, '\s*')) AS minutes_blank,
        regexp_full_match(pfpi_minutes, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS minutes_plain
    FROM delay_records r
), flagged AS (
    SELECT *,
        coalesce(s_num BETWEEN 84208 AND 85739, false) OR coalesce(e_num BETWEEN 84208 AND 85739, false) AS in_region
    FROM checked
), classified AS (
    SELECT *,
        CASE WHEN bad_code THEN 'code'
             WHEN in_region AND dep_date IS NULL THEN 'date'
             WHEN in_region AND NOT minutes_blank AND NOT coalesce(minutes_plain, false) THEN 'minutes'
        END AS problem
    FROM flagged
), kept AS (
    SELECT c.*,
        CASE WHEN NOT minutes_blank THEN CAST(pfpi_minutes AS DOUBLE) END AS minutes,
        CASE WHEN event_type IS NULL OR regexp_full_match(event_type, '\s*') THEN NULL
             ELSE event_type IN ('C', 'D', 'O', 'P', 'S', 'F') END AS is_cancelled,
        ir.is_weather_related
    FROM classified c LEFT JOIN incident_reasons ir ON c.incident_reason = ir.incident_reason
    WHERE in_region AND problem IS NULL
)
