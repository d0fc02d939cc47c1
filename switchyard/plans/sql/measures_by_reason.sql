SELECT reason, CAST(count(*) AS BIGINT) AS calls_handled,
       CAST(sum(duration_sec) AS DOUBLE) / count(*) AS avg_handle_time_sec,
       CAST(count_if(resolved_flag) AS DOUBLE) / count(*) AS resolution_rate,
       CAST(count(DISTINCT agent_num) AS BIGINT) AS active_agents
FROM fact GROUP BY reason
