SELECT 'stg_call_raw' AS table_name, c AS column_name, CAST(w AS INTEGER) AS max_width, CAST(n AS BIGINT) AS too_long_rows FROM (
    SELECT unnest(['call_ref', 'agent_id_raw', 'reason', 'source_system']) AS c, unnest([20, 20, 100, 30]) AS w,
           unnest([count_if(length(call_ref) > 20), count_if(length(agent_id_raw) > 20),
                   count_if(length(reason) > 100), count_if(length(source_system) > 30)]) AS n
    FROM stage)
UNION ALL
SELECT 'dim_manager', c, w, n FROM (
    SELECT unnest(['manager_id', 'manager_name', 'title']) AS c, unnest([10, 100, 50]) AS w,
           unnest([count_if(length(manager_id) > 10), count_if(length(manager_name) > 100),
                   count_if(length(title) > 50)]) AS n
    FROM mgr)
UNION ALL
SELECT 'dim_agent', c, w, n FROM (
    SELECT unnest(['agent_name', 'manager_id', 'manager_assignment_status']) AS c, unnest([100, 10, 30]) AS w,
           unnest([count_if(length(agent_name) > 100), count_if(length(manager_id) > 10),
                   count_if(length(manager_assignment_status) > 30)]) AS n
    FROM dim_agent)
UNION ALL
SELECT 'fact_call_clean', c, w, n FROM (
    SELECT unnest(['call_ref', 'reason', 'winning_source']) AS c, unnest([20, 100, 30]) AS w,
           unnest([count_if(length(call_ref) > 20), count_if(length(reason) > 100),
                   count_if(length(winning_source) > 30)]) AS n
    FROM fact)
UNION ALL
SELECT 'dim_date', c, w, 0 FROM (
    SELECT unnest(['day_name', 'month_name', 'year_month']) AS c, unnest([10, 10, 7]) AS w)
