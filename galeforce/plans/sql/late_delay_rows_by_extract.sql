-- after: kept_region_rows

, p AS (
    SELECT *, CASE WHEN month(dep_date) >= 4 THEN year(dep_date) ELSE year(dep_date) - 1 END AS fy FROM checked WHERE dep_date IS NOT NULL
), q AS (
    SELECT *, fy * 13 + least(CAST(floor(datediff('day', make_date(fy, 4, 1), dep_date) / 28) AS INT), 12) AS dep_ord,
           CAST(substr(financial_year_period, 1, 4) AS INT) * 13 + CAST(substr(financial_year_period, 10, 2) AS INT) - 1 AS ext_ord
    FROM p WHERE regexp_full_match(financial_year_period, '[0-9]{4}/[0-9]{2}_P[0-9]{2}')
)
SELECT financial_year_period, count(*) AS late_rows,
       coalesce(sum(CASE WHEN minutes_plain THEN CAST(pfpi_minutes AS DOUBLE) END), 0.0) AS late_minutes,
       CAST(max(ext_ord - dep_ord) AS INT) AS max_periods_late
FROM q WHERE ext_ord > dep_ord GROUP BY financial_year_period
