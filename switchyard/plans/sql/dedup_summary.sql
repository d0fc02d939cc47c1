SELECT CAST(count(*) AS BIGINT) AS rows_unioned,
       CAST(count(*) - count(DISTINCT call_ref) AS BIGINT) AS rows_superseded,
       CAST(count(DISTINCT call_ref) AS BIGINT) AS rows_kept
FROM competing
