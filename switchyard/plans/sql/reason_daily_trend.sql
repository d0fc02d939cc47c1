, days AS (
    SELECT reason, call_date, count(*) AS calls_handled, sum(duration_sec) / count(*) AS avg_handle_time_sec,
           count(*) FILTER (WHERE resolved_flag) / count(*) AS resolution_rate
    FROM fact GROUP BY ALL
)
SELECT d.*, (SELECT count(*) FROM fact f
             WHERE f.reason IS NOT DISTINCT FROM d.reason AND f.call_date BETWEEN d.call_date - 6 AND d.call_date)
            / least(7, d.call_date - (SELECT min(call_date) FROM fact) + 1) AS rolling_7day_avg_calls
FROM days d
