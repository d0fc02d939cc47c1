, weeks AS (
    SELECT agent_num, CAST(date_trunc('week', call_date) AS DATE) AS week_start, agent_name, manager_id,
           count(*) AS calls_handled, sum(duration_sec) / count(*) AS avg_handle_time_sec,
           count(*) FILTER (WHERE resolved_flag) / count(*) AS resolution_rate
    FROM model GROUP BY ALL
)
SELECT agent_num, week_start,
       CAST((week_start - min(week_start) OVER (PARTITION BY agent_num)) // 7 AS INTEGER) AS weeks_since_first_call,
       agent_name, manager_id, calls_handled, avg_handle_time_sec, resolution_rate,
       CAST(rank() OVER (PARTITION BY week_start, manager_id ORDER BY calls_handled DESC) AS INTEGER) AS rank_within_team_by_volume,
       CAST(rank() OVER (PARTITION BY week_start, manager_id ORDER BY avg_handle_time_sec) AS INTEGER) AS rank_within_team_by_speed
FROM weeks
