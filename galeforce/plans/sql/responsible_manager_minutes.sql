-- after: kept_region_rows

, s AS (SELECT responsible_manager, count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes FROM kept GROUP BY responsible_manager)
SELECT *, CASE WHEN sum(minutes) OVER () <> 0 THEN minutes / sum(minutes) OVER () END AS share FROM s
