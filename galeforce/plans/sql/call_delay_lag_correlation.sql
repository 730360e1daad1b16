-- after: call_rows
, rail AS (
    SELECT dep_date AS rail_day, coalesce(sum(CASE WHEN is_weather_related THEN coalesce(minutes, 0.0) END), 0.0) AS w
    FROM kept GROUP BY dep_date
), shifted AS (
    SELECT lag, rail_day, w, rail_day + CAST(lag AS INT) AS day FROM rail, (SELECT unnest(range(0, 8)) AS lag)
), j AS (SELECT shifted.*, CAST(daily.calls AS DOUBLE) AS c FROM shifted JOIN daily USING (day))
SELECT CAST(lag AS INT) AS lag, count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_pop(w) > 0 AND var_pop(c) > 0 THEN corr(w, c) END AS corr_weather
FROM j GROUP BY lag
