SELECT call_date, CAST(hour(start_ts) AS INTEGER) AS start_hour, manager_id, manager_name,
       count(*) AS calls_handled, sum(duration_sec) / count(*) AS avg_handle_time_sec
FROM model GROUP BY ALL
