-- after: call_rows

, st AS (SELECT * FROM storm_windows WHERE end_date >= start_date),
a AS (SELECT st.storm_name, CAST(count(daily.day) AS INT) AS storm_days, avg(daily.calls) AS storm_daily_calls
      FROM st LEFT JOIN daily ON daily.day BETWEEN st.start_date AND st.end_date GROUP BY st.storm_name),
b AS (SELECT st.storm_name, avg(daily.calls) AS baseline_daily_calls
      FROM st LEFT JOIN daily ON daily.day BETWEEN st.start_date - 28 AND st.start_date - 1 GROUP BY st.storm_name)
SELECT a.storm_name, storm_days, storm_daily_calls, baseline_daily_calls,
       CASE WHEN baseline_daily_calls <> 0 THEN storm_daily_calls / baseline_daily_calls END AS ratio
FROM a JOIN b USING (storm_name)
