SELECT call_date, CAST(count(*) AS BIGINT) AS calls_handled,
       CAST(sum(duration_sec) AS DOUBLE) / count(*) AS avg_handle_time_sec,
       CAST(count_if(resolved_flag) AS DOUBLE) / count(*) AS resolution_rate,
       CAST(count(DISTINCT agent_num) AS BIGINT) AS active_agents,
       CAST(count_if(manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP') AS BIGINT) AS unmapped_call_count,
       CAST(count(DISTINCT CASE WHEN manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP' THEN agent_num END) AS BIGINT) AS unmapped_agent_count,
       CAST(count_if(manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP') AS DOUBLE) / count(*) AS unmapped_call_pct
FROM model GROUP BY call_date
