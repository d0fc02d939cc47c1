SELECT 'status_domain' AS check_name, 'dim_agent' AS table_name,
       CAST(count_if(manager_assignment_status NOT IN ('MAPPED', 'UNMAPPED_ORG_CHART_GAP')) AS BIGINT) AS failing_rows
FROM dim_agent
UNION ALL
SELECT 'duration_positive', 'fact_call_clean', count_if(NOT (duration_sec > 0)) FROM fact
