-- after: kept_region_rows
-- Parsed call rows of both publications, the area's stitched series and its daily calls.
, cur AS (
    SELECT c.*, coalesce(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(date, '/', 3), CAST(split_part(date, '/', 2) AS INT), CAST(split_part(date, '/', 1) AS INT)) AS DATE) END, CASE WHEN regexp_full_match(date, '[0-9]+') AND TRY_CAST(date AS INT) <= 2958465 THEN CAST(DATE '1899-12-30' + TRY_CAST(date AS INT) AS DATE) END) AS pdate, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(date, '/', 3), CAST(split_part(date, '/', 2) AS INT), CAST(split_part(date, '/', 1) AS INT)) AS DATE) END AS dmy_date, CASE WHEN regexp_full_match(date, '[0-9]{1,6}') THEN CAST(DATE '1899-12-30' + CAST(date AS INT) AS DATE) END AS serial_date,
           CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS INT) END AS pvalue
    FROM call_counts c
), cur_series AS (
    SELECT pdate AS "DATE", pvalue AS "VALUE" FROM cur
    WHERE item_number = 'A01' AND contract_name IN ('Pendale (HUC)', 'Pendale', 'Pendale 111AF1')
      AND pdate IS NOT NULL AND (value IS NULL OR pvalue IS NOT NULL)
), leg AS (
    SELECT l.*, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(date, '/', 3), CAST(split_part(date, '/', 2) AS INT), CAST(split_part(date, '/', 1) AS INT)) AS DATE) END AS pdate, CASE WHEN regexp_full_match(measure_5_3, '[0-9]+') THEN TRY_CAST(measure_5_3 AS INT) END AS pvalue FROM call_counts_legacy l
    WHERE contract_name = 'Pendale 111AF1'
), leg_series AS (
    SELECT pdate AS "DATE", pvalue AS "VALUE" FROM leg WHERE pdate IS NOT NULL AND (measure_5_3 IS NULL OR pvalue IS NOT NULL)
), series AS (
    SELECT * FROM cur_series UNION ALL SELECT * FROM leg_series
), daily_all AS (
    SELECT "DATE" AS day, sum(CAST("VALUE" AS BIGINT)) AS calls FROM series GROUP BY "DATE"
), daily AS (
    SELECT * FROM daily_all WHERE calls IS NOT NULL
)
