SELECT call_date, (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_row_count,
       CAST(count(*) AS BIGINT) AS rows_in_context, CAST(count(DISTINCT call_ref) AS BIGINT) AS distinct_call_refs,
       CASE WHEN count(*) = count(DISTINCT call_ref) THEN 'PASS'
            ELSE 'FAIL - duplicate call_ref present in fact_call_clean' END AS dedup_integrity
FROM fact GROUP BY call_date
