-- after: kept_region_rows

, p AS (
    SELECT *, CASE WHEN month(dep_date) >= 4 THEN year(dep_date) ELSE year(dep_date) - 1 END AS fy FROM kept
), q AS (
    SELECT *, least(CAST(floor(datediff('day', make_date(fy, 4, 1), dep_date) / 28) AS INT) + 1, 13) AS pn FROM p
)
SELECT printf('%d/%02d_P%02d', fy, (fy + 1) % 100, pn) AS period,
       CAST(make_date(fy, 4, 1) + (pn - 1) * 28 AS DATE) AS period_start,
       CASE WHEN pn = 13 THEN make_date(fy + 1, 3, 31) ELSE CAST(make_date(fy, 4, 1) + pn * 28 - 1 AS DATE) END AS period_end,
       count(*) AS rows, sum(coalesce(minutes, 0.0)) AS minutes, coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS weather_minutes
FROM q GROUP BY fy, pn
