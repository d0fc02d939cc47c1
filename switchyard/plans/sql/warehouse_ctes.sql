-- Shared definitions: feed lines parsed as the staging job parses them, the
-- fact (newest valid version per call, last arrival wins a tie), the current
-- org chart line per agent, the manager list, the agent dimension, the call
-- model and the agent-day aggregate. Patterns are anchored at both ends.
WITH lines AS (
    SELECT CallRef, AgentID, CallDate, StartTime, DurationSec, Reason, Resolved, LoadTimestamp, ExportRow,
           'north_east' AS source_system, 1 AS source_order FROM calls_north_east
    UNION ALL
    SELECT CallRef, AgentID, CallDate, StartTime, DurationSec, Reason, Resolved, LoadTimestamp, ExportRow,
           'west_south', 2 FROM calls_west_south
    UNION ALL
    SELECT CallRef, AgentID, CallDate, StartTime, DurationSec, Reason, Resolved, LoadTimestamp, ExportRow,
           'enterprise', 3 FROM calls_enterprise
    UNION ALL
    SELECT CallRef, AgentID, CallDate, StartTime, DurationSec, Reason, Resolved, LoadTimestamp, ExportRow,
           'qa_corrections', 4 FROM calls_qa_corrections
),
parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(AgentID, '([0-9]+)', 1) AS INTEGER) AS agent_num,
        CASE WHEN regexp_matches(CallDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN CAST(try_strptime(CallDate, '%Y-%m-%d') AS DATE) END AS call_date,
        CASE WHEN regexp_matches(StartTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]$')
             THEN try_strptime(StartTime, '%Y-%m-%d %H:%M:%S') END AS start_ts,
        CASE WHEN regexp_matches(DurationSec, '^[ \t]*[+-]?[0-9]+[ \t]*$')
             THEN TRY_CAST(trim(DurationSec, E' \t') AS INTEGER) END AS duration_sec,
        NULLIF(trim(Reason, E' \t\n\r\f' || chr(11)), '') AS reason_clean,
        CASE WHEN regexp_matches(Resolved, '^[ \t]*[+-]?[0-9]+[ \t]*$')
             THEN TRY_CAST(trim(Resolved, E' \t') AS INTEGER) <> 0 END AS resolved_flag,
        CASE WHEN regexp_matches(LoadTimestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]$')
             THEN try_strptime(LoadTimestamp, '%Y-%m-%d %H:%M:%S') END AS load_ts
    FROM lines
),
judged AS (
    SELECT *,
        CASE WHEN duration_sec IS NULL THEN 'bad_duration'
             WHEN resolved_flag IS NULL THEN 'bad_resolved'
             WHEN call_date IS NULL THEN 'bad_call_date'
             WHEN start_ts IS NULL THEN 'bad_start_time'
             WHEN load_ts IS NULL THEN 'bad_load_ts' END AS stage_failure
    FROM parsed
),
checked AS (
    SELECT *, CASE WHEN agent_num IS NULL THEN 'bad_agent_id' ELSE stage_failure END AS reject_reason
    FROM judged
),
stage AS (
    SELECT CallRef AS call_ref, AgentID AS agent_id_raw, agent_num, call_date, start_ts, duration_sec,
           reason_clean AS reason, resolved_flag, load_ts, source_system, source_order, ExportRow AS export_row
    FROM checked WHERE stage_failure IS NULL
),
competing AS (SELECT * FROM stage WHERE agent_num IS NOT NULL),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, source_order DESC, export_row DESC) AS rn_last,
        row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, source_order ASC, export_row ASC) AS rn_first
    FROM competing
),
fact AS (
    SELECT call_ref, agent_num, call_date, start_ts, duration_sec, reason, resolved_flag,
           source_system AS winning_source, load_ts
    FROM ranked WHERE rn_last = 1
),
fact_first AS (
    SELECT call_ref, agent_num, call_date, start_ts, duration_sec, reason, resolved_flag,
           source_system AS winning_source, load_ts
    FROM ranked WHERE rn_first = 1
),
org AS (
    SELECT CAST(AgentNum AS INTEGER) AS agent_num, AgentName AS agent_name, ManagerID AS manager_id
    FROM (SELECT *, row_number() OVER (PARTITION BY AgentNum ORDER BY ExportRow DESC) AS rn FROM org_chart_export)
    WHERE rn = 1
),
mgr AS (
    SELECT ManagerID AS manager_id, ManagerName AS manager_name, Title AS title FROM manager_reference_export
),
dim_agent AS (
    SELECT agent_num, agent_name, manager_id, 'MAPPED' AS manager_assignment_status FROM org
    UNION ALL
    SELECT DISTINCT f.agent_num, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'UNMAPPED_ORG_CHART_GAP'
    FROM fact f WHERE NOT EXISTS (SELECT 1 FROM org o WHERE o.agent_num = f.agent_num)
),
model AS (
    SELECT f.call_ref, f.agent_num, f.call_date, f.start_ts, f.duration_sec, f.reason, f.resolved_flag,
           f.winning_source, a.agent_name, a.manager_id, a.manager_assignment_status, m.manager_name, m.title,
           CAST(isodow(f.call_date) AS INTEGER) AS day_of_week, dayname(f.call_date) AS day_name,
           isodow(f.call_date) <= 5 AS is_weekday, CAST(week(f.call_date) AS INTEGER) AS iso_week,
           CAST(month(f.call_date) AS INTEGER) AS month_num, monthname(f.call_date) AS month_name,
           CAST(year(f.call_date) AS INTEGER) AS year_num, strftime(f.call_date, '%Y-%m') AS year_month
    FROM fact f
    JOIN dim_agent a ON a.agent_num = f.agent_num
    LEFT JOIN mgr m ON m.manager_id = a.manager_id
),
agent_days AS (
    SELECT call_date, agent_num, count(*) AS calls, sum(duration_sec) AS duration_total,
           count_if(resolved_flag) AS resolved
    FROM fact GROUP BY call_date, agent_num
),
daily_stats AS (
    SELECT agent_num, call_date, CAST(duration_total AS DOUBLE) / calls AS daily_avg_handle_time FROM agent_days
),
scorecard AS (
    SELECT d.call_date, a.manager_id, m.manager_name, d.agent_num, a.agent_name,
           CAST(d.calls AS BIGINT) AS calls_handled,
           CAST(d.duration_total AS DOUBLE) / d.calls AS avg_handle_time_sec,
           CAST(d.resolved AS DOUBLE) / d.calls AS resolution_rate
    FROM agent_days d
    JOIN dim_agent a ON a.agent_num = d.agent_num
    LEFT JOIN mgr m ON m.manager_id = a.manager_id
),
ranked_scorecard AS (
    SELECT *,
        CAST(rank() OVER (PARTITION BY call_date, manager_id ORDER BY calls_handled DESC) AS INTEGER) AS rank_within_team_by_volume,
        CAST(rank() OVER (PARTITION BY call_date, manager_id ORDER BY avg_handle_time_sec ASC) AS INTEGER) AS rank_within_team_by_speed
    FROM scorecard
),
rollup AS (
    SELECT d.call_date, m.manager_id, m.manager_name,
           CAST(sum(d.calls) AS BIGINT) AS team_calls_handled, CAST(count(*) AS BIGINT) AS active_agents,
           CAST(sum(d.duration_total) AS DOUBLE) / sum(d.calls) AS team_avg_handle_time_sec,
           CAST(sum(d.resolved) AS DOUBLE) / sum(d.calls) AS team_resolution_rate
    FROM agent_days d
    JOIN dim_agent a ON a.agent_num = d.agent_num
    JOIN mgr m ON m.manager_id = a.manager_id
    GROUP BY d.call_date, m.manager_id, m.manager_name
),
ranked_rollup AS (
    SELECT *, CAST(rank() OVER (PARTITION BY call_date ORDER BY team_calls_handled DESC) AS INTEGER) AS team_rank_by_volume
    FROM rollup
),
unmapped_days AS (
    SELECT d.call_date,
           CAST(sum(CASE WHEN a.manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP' THEN d.calls ELSE 0 END) AS BIGINT) AS unmapped_call_count,
           CAST(count_if(a.manager_assignment_status = 'UNMAPPED_ORG_CHART_GAP') AS BIGINT) AS unmapped_agent_count,
           CAST(sum(d.calls) AS BIGINT) AS day_calls
    FROM agent_days d JOIN dim_agent a ON a.agent_num = d.agent_num
    GROUP BY d.call_date
)
