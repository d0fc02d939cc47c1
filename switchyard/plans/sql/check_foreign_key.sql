SELECT 'dim_agent.manager_id' AS child, 'dim_manager.manager_id' AS parent,
       CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT manager_id) AS BIGINT) AS orphan_values
FROM dim_agent a
WHERE a.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mgr m WHERE m.manager_id = a.manager_id)
UNION ALL
SELECT 'fact_call_clean.agent_num', 'dim_agent.agent_num', count(*), count(DISTINCT agent_num)
FROM fact f
WHERE f.agent_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_agent a WHERE a.agent_num = f.agent_num)
