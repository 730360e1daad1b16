-- after: call_rows

SELECT CAST(date_trunc('week', "DATE") AS DATE) AS week_start, coalesce(sum(CAST("VALUE" AS BIGINT)), 0) AS calls,
       CAST(count(DISTINCT "DATE") AS INT) AS days
FROM series GROUP BY ALL
