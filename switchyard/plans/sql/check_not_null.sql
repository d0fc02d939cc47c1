SELECT 'stg_call_raw' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows FROM (
    SELECT unnest(['call_ref', 'agent_id_raw', 'call_date', 'start_ts', 'duration_sec', 'resolved_flag', 'load_ts',
                   'source_system', 'ingested_at']) AS c,
           unnest([count_if(call_ref IS NULL), count_if(agent_id_raw IS NULL), count_if(call_date IS NULL),
                   count_if(start_ts IS NULL), count_if(duration_sec IS NULL), count_if(resolved_flag IS NULL),
                   count_if(load_ts IS NULL), count_if(source_system IS NULL), 0]) AS n
    FROM stage)
UNION ALL
SELECT 'dim_manager', c, n FROM (
    SELECT unnest(['manager_id', 'manager_name', 'title']) AS c,
           unnest([count_if(manager_id IS NULL), count_if(manager_name IS NULL), count_if(title IS NULL)]) AS n
    FROM mgr)
UNION ALL
SELECT 'dim_agent', c, n FROM (
    SELECT unnest(['agent_num', 'manager_assignment_status']) AS c,
           unnest([count_if(agent_num IS NULL), count_if(manager_assignment_status IS NULL)]) AS n
    FROM dim_agent)
UNION ALL
SELECT 'fact_call_clean', c, n FROM (
    SELECT unnest(['call_ref', 'agent_num', 'call_date', 'start_ts', 'duration_sec', 'resolved_flag', 'winning_source',
                   'load_ts', 'loaded_at']) AS c,
           unnest([count_if(call_ref IS NULL), count_if(agent_num IS NULL), count_if(call_date IS NULL),
                   count_if(start_ts IS NULL), count_if(duration_sec IS NULL), count_if(resolved_flag IS NULL),
                   count_if(winning_source IS NULL), count_if(load_ts IS NULL), 0]) AS n
    FROM fact)
UNION ALL
SELECT 'dim_date', c, 0 FROM (
    SELECT unnest(['date_key', 'day_of_week', 'day_name', 'is_weekday', 'iso_week', 'month_num', 'month_name',
                   'year_num', 'year_month']) AS c)
