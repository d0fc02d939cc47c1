SELECT 'stg_call_raw' AS table_name, 'source_order, export_row' AS key_columns,
       CAST(count(*) AS BIGINT) AS duplicated_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT count(*) AS n FROM stage GROUP BY source_order, export_row HAVING count(*) > 1)
UNION ALL
SELECT 'dim_manager', 'manager_id', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM mgr GROUP BY manager_id HAVING count(*) > 1)
UNION ALL
SELECT 'dim_agent', 'agent_num', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM dim_agent GROUP BY agent_num HAVING count(*) > 1)
UNION ALL
SELECT 'fact_call_clean', 'call_ref', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM fact GROUP BY call_ref HAVING count(*) > 1)
UNION ALL
SELECT 'dim_date', 'date_key', 0, 0
