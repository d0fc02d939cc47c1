SELECT d.agent_num, c.date_key, avg(d.daily_avg_handle_time) AS rolling_7day_avg_handle_time
FROM daily_stats d
JOIN (SELECT CAST(unnest(generate_series(min(call_date) - 30, max(call_date) + 30, INTERVAL 1 DAY)) AS DATE) AS date_key FROM fact) c
  ON d.call_date BETWEEN c.date_key - 6 AND c.date_key
GROUP BY d.agent_num, c.date_key
