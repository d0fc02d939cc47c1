SELECT t.manager_id, c.date_key, avg(t.daily_avg) AS rolling_7day_avg_handle_time
FROM (SELECT manager_id, call_date, CAST(sum(duration_sec) AS DOUBLE) / count(*) AS daily_avg FROM model GROUP BY manager_id, call_date) t
JOIN (SELECT CAST(unnest(generate_series(min(call_date) - 30, max(call_date) + 30, INTERVAL 1 DAY)) AS DATE) AS date_key FROM fact) c
  ON t.call_date BETWEEN c.date_key - 6 AND c.date_key
GROUP BY t.manager_id, c.date_key
