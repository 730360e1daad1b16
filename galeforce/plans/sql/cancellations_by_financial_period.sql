-- after: kept_region_rows
, p AS (SELECT *, CASE WHEN month(dep_date) >= 4 THEN year(dep_date) ELSE year(dep_date) - 1 END AS fy FROM kept),
q AS (SELECT *, least(CAST(floor(datediff('day', make_date(fy, 4, 1), dep_date) / 28) AS INT) + 1, 13) AS pn FROM p)
SELECT printf('%d/%02d_P%02d', fy, (fy + 1) % 100, pn) AS period, is_weather_related, count(*) AS rows,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_rows, count(*) FILTER (WHERE is_cancelled) / count(*) AS cancel_share
FROM q GROUP BY ALL
