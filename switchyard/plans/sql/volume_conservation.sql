SELECT t.call_date, t.total_calls,
       CAST(coalesce(r.team_calls, 0) AS BIGINT) AS team_calls,
       CAST(coalesce(u.unmapped_call_count, 0) AS BIGINT) AS unmapped_calls,
       CAST(t.total_calls - coalesce(r.team_calls, 0) - coalesce(u.unmapped_call_count, 0) AS BIGINT) AS other_calls,
       t.total_calls - coalesce(r.team_calls, 0) - coalesce(u.unmapped_call_count, 0) = 0 AS holds
FROM (SELECT call_date, CAST(count(*) AS BIGINT) AS total_calls FROM fact GROUP BY call_date) t
LEFT JOIN (SELECT call_date, sum(team_calls_handled) AS team_calls FROM rollup GROUP BY call_date) r ON r.call_date = t.call_date
LEFT JOIN (SELECT call_date, unmapped_call_count FROM unmapped_days WHERE unmapped_call_count > 0) u ON u.call_date = t.call_date
