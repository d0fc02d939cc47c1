SELECT c.call_date, c.manager_assignment_status, c.calls_handled, d.unmapped_call_count, d.unmapped_agent_count,
       d.unmapped_call_pct
FROM (SELECT call_date, manager_assignment_status, CAST(count(*) AS BIGINT) AS calls_handled
      FROM model GROUP BY call_date, manager_assignment_status) c
JOIN (SELECT call_date,
             CAST(count_if(manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP') AS BIGINT) AS unmapped_call_count,
             CAST(count(DISTINCT CASE WHEN manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP' THEN agent_num END) AS BIGINT) AS unmapped_agent_count,
             CAST(count_if(manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP') AS DOUBLE) / count(*) AS unmapped_call_pct
      FROM model GROUP BY call_date) d ON d.call_date = c.call_date
