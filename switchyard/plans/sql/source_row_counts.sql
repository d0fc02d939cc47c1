SELECT 'north_east' AS source, CAST(count(*) AS BIGINT) AS row_count FROM calls_north_east
UNION ALL SELECT 'west_south', count(*) FROM calls_west_south
UNION ALL SELECT 'enterprise', count(*) FROM calls_enterprise
UNION ALL SELECT 'qa_corrections', count(*) FROM calls_qa_corrections
UNION ALL SELECT 'org_chart', count(*) FROM org_chart_export
UNION ALL SELECT 'manager_reference', count(*) FROM manager_reference_export
