SELECT agent_num, call_date,
       avg(daily_avg_handle_time) OVER (PARTITION BY agent_num ORDER BY call_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7row_avg_handle_time
FROM daily_stats
