SELECT call_date, agent_num, aht_int_truncated, aht_float_correct,
       aht_float_correct - aht_int_truncated AS truncation_loss_sec
FROM (
    SELECT call_date, agent_num,
           CAST(trunc(CAST(duration_total AS DOUBLE) / calls) AS INTEGER) AS aht_int_truncated,
           CAST(duration_total AS DOUBLE) / calls AS aht_float_correct
    FROM agent_days
) WHERE aht_float_correct <> aht_int_truncated
ORDER BY truncation_loss_sec DESC, call_date ASC, agent_num ASC
LIMIT 20
