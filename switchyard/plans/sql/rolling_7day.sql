SELECT d.agent_num, d.call_date, d.daily_avg_handle_time,
       avg(w.daily_avg_handle_time) AS rolling_7day_avg_handle_time,
       CAST(count(*) AS BIGINT) AS days_with_calls_in_window
FROM daily_stats d
JOIN daily_stats w ON w.agent_num = d.agent_num AND w.call_date BETWEEN d.call_date - 6 AND d.call_date
GROUP BY d.agent_num, d.call_date, d.daily_avg_handle_time
