SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT f.agent_num) AS BIGINT) AS distinct_agents,
       CAST(count(DISTINCT f.call_date) AS BIGINT) AS distinct_dates,
       CAST(count_if(f.reason IS NULL) AS BIGINT) AS missing_reason_rows,
       CAST(count_if(f.reason IS NULL) AS DOUBLE) / NULLIF(count(*), 0) AS missing_reason_share,
       CAST(count_if(o.agent_num IS NULL) AS BIGINT) AS unmapped_rows,
       CAST(count_if(o.agent_num IS NULL) AS DOUBLE) / NULLIF(count(*), 0) AS unmapped_share,
       CAST(count_if(f.duration_sec <= 0) AS BIGINT) AS nonpositive_duration_rows
FROM fact_first f LEFT JOIN org o ON o.agent_num = f.agent_num
