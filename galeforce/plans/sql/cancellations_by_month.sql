-- after: kept_region_rows

SELECT CAST(year(dep_date) AS INT) AS year, CAST(month(dep_date) AS INT) AS month, is_weather_related,
       count(*) AS rows, count(*) FILTER (WHERE is_cancelled) AS cancelled_rows,
       count(*) FILTER (WHERE is_cancelled) / count(*) AS cancel_share
FROM kept GROUP BY ALL
