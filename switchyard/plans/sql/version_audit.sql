SELECT call_ref, CAST(count(*) AS BIGINT) AS version_count,
       string_agg(source_system, ', ' ORDER BY load_ts DESC, source_order DESC, export_row DESC) AS sources_seen
FROM stage GROUP BY call_ref HAVING count(*) > 1
