WITH texts AS (SELECT date FROM call_counts UNION ALL SELECT date FROM call_counts_legacy),
c AS (SELECT date AS raw_date, count(*) AS rows FROM texts GROUP BY date)
SELECT raw_date,
       CASE WHEN CASE WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(raw_date, '/', 3), CAST(split_part(raw_date, '/', 2) AS INT), CAST(split_part(raw_date, '/', 1) AS INT)) AS DATE) END IS NOT NULL THEN 'dmy' WHEN CASE WHEN regexp_full_match(raw_date, '[0-9]{1,6}') THEN CAST(DATE '1899-12-30' + CAST(raw_date AS INT) AS DATE) END IS NOT NULL THEN 'serial' ELSE 'invalid' END AS form,
       coalesce(CASE WHEN regexp_full_match(raw_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(printf('%s-%02d-%02d', split_part(raw_date, '/', 3), CAST(split_part(raw_date, '/', 2) AS INT), CAST(split_part(raw_date, '/', 1) AS INT)) AS DATE) END, CASE WHEN regexp_full_match(raw_date, '[0-9]{1,6}') THEN CAST(DATE '1899-12-30' + CAST(raw_date AS INT) AS DATE) END) AS parsed_date, rows
FROM c
