SELECT CAST(count(*) AS BIGINT) AS fact_row_count, CAST(count(DISTINCT call_ref) AS BIGINT) AS distinct_call_refs,
       CASE WHEN count(*) = count(DISTINCT call_ref) THEN 'PASS' ELSE 'FAIL - duplicate call_ref present' END AS dedup_integrity
FROM fact
