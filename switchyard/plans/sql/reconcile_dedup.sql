SELECT l.call_ref, f.source_system AS first_source, f.export_row AS first_export_row,
       l.source_system AS last_source, l.export_row AS last_export_row,
       (f.agent_num IS DISTINCT FROM l.agent_num OR f.call_date IS DISTINCT FROM l.call_date
        OR f.start_ts IS DISTINCT FROM l.start_ts OR f.duration_sec IS DISTINCT FROM l.duration_sec
        OR f.reason IS DISTINCT FROM l.reason OR f.resolved_flag IS DISTINCT FROM l.resolved_flag
        OR f.source_system IS DISTINCT FROM l.source_system) AS values_differ
FROM ranked l JOIN ranked f ON f.call_ref = l.call_ref AND f.rn_first = 1
WHERE l.rn_last = 1 AND (f.source_order <> l.source_order OR f.export_row <> l.export_row)
