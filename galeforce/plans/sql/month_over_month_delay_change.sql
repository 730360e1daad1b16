-- after: kept_region_rows

, m AS (
    SELECT CAST(year(dep_date) AS INT) AS year, CAST(month(dep_date) AS INT) AS month, sum(coalesce(minutes, 0.0)) AS total_minutes
    FROM kept GROUP BY ALL
)
SELECT a.year, a.month, a.total_minutes, b.total_minutes AS prev_minutes, a.total_minutes - b.total_minutes AS change,
       CASE WHEN b.total_minutes <> 0 THEN (a.total_minutes - b.total_minutes) / b.total_minutes END AS pct_change
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
