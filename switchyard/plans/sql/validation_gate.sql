SELECT CAST(count_if(duration_sec <= 0) AS BIGINT) AS nonpositive_duration_rows,
       CASE WHEN count_if(duration_sec <= 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM fact_first
