-- after: clean_rows
, days AS (
    SELECT ORIGIN_DEPARTURE_DATE AS d,
           coalesce(sum(CASE WHEN IS_WEATHER_RELATED IS NOT NULL THEN coalesce(PFPI_MINUTES, 0.0) END), 0.0) AS total
    FROM clean GROUP BY ORIGIN_DEPARTURE_DATE
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year(d), month(d) ORDER BY total DESC, d) AS rn FROM days
)
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, d AS peak_day, total AS peak_total FROM ranked WHERE rn = 1
