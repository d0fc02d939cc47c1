SELECT DISTINCT f.agent_num FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM org_chart_export o WHERE o.AgentNum = f.agent_num)
