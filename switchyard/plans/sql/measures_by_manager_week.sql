SELECT year_num, iso_week, manager_id, manager_name, CAST(count(*) AS BIGINT) AS calls_handled,
       CAST(sum(duration_sec) AS DOUBLE) / count(*) AS avg_handle_time_sec,
       CAST(count_if(resolved_flag) AS DOUBLE) / count(*) AS resolution_rate,
       CAST(count(DISTINCT agent_num) AS BIGINT) AS active_agents,
       CAST(count_if(manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP') AS BIGINT) AS unmapped_call_count
FROM model GROUP BY year_num, iso_week, manager_id, manager_name
