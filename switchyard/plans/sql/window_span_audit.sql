SELECT agent_num, call_date, window_start_date, rows_in_window, window_calendar_span
FROM (
    SELECT agent_num, call_date,
           min(call_date) OVER w AS window_start_date,
           CAST(count(*) OVER w AS BIGINT) AS rows_in_window,
           CAST(datediff('day', min(call_date) OVER w, call_date) + 1 AS INTEGER) AS window_calendar_span
    FROM daily_stats
    WINDOW w AS (PARTITION BY agent_num ORDER BY call_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) WHERE rows_in_window = 7 AND window_calendar_span > 7
