SELECT call_date, unmapped_call_count, unmapped_agent_count,
       CAST(unmapped_call_count AS DOUBLE) / day_calls AS unmapped_call_pct
FROM unmapped_days WHERE unmapped_call_count > 0
