-- after: call_rows

, calendar AS (
    SELECT CAST(unnest(generate_series(DATE '1970-04-01', DATE '2070-03-31', INTERVAL 1 DAY)) AS DATE) AS day
), years AS (
    SELECT day, CASE WHEN month(day) >= 4 THEN year(day) ELSE year(day) - 1 END AS fy FROM calendar
), labelled AS (
    SELECT day, printf('%d/%02d_P%02d', fy, (fy + 1) % 100, least(CAST(floor(datediff('day', make_date(fy, 4, 1), day) / 28) AS INT) + 1, 13)) AS label FROM years
), covered AS (
    SELECT 'delays' AS source, day FROM labelled WHERE label IN (SELECT financial_year_period FROM delay_records)
    UNION ALL SELECT 'calls', day FROM daily WHERE day IS NOT NULL
), gaps AS (
    SELECT source, CAST(lag(day) OVER (PARTITION BY source ORDER BY day) + 1 AS DATE) AS first_day, CAST(day - 1 AS DATE) AS last_day FROM covered
)
SELECT source, first_day, last_day, CAST(datediff('day', first_day, last_day) + 1 AS INT) AS days,
       (SELECT CAST(count(*) AS INT) FROM calendar c WHERE c.day BETWEEN first_day AND last_day
          AND EXISTS (SELECT 1 FROM storm_windows s WHERE c.day BETWEEN s.start_date AND s.end_date)) AS storm_days
FROM gaps WHERE first_day <= last_day
