SELECT f.call_ref, f.agent_num, o.agent_name, o.manager_id,
       CASE WHEN o.agent_num IS NULL THEN 'UNMAPPED_ORG_CHART_GAP' ELSE 'MAPPED' END AS manager_assignment_status,
       f.call_date, f.start_ts, f.duration_sec, f.reason, f.resolved_flag AS resolved, f.load_ts,
       f.winning_source AS source
FROM fact_first f LEFT JOIN org o ON o.agent_num = f.agent_num
