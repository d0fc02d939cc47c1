SELECT f.call_ref, f.call_date, f.winning_source, c.first_load_ts, f.load_ts AS winning_load_ts,
       CAST(c.valid_versions AS BIGINT) AS valid_versions,
       CAST(datediff('day', CAST(c.first_load_ts AS DATE), CAST(f.load_ts AS DATE)) AS INTEGER) AS lag_days,
       CAST(datediff('day', f.call_date, CAST(f.load_ts AS DATE)) AS INTEGER) AS days_after_call
FROM fact f
JOIN (SELECT call_ref, min(load_ts) AS first_load_ts, count(*) AS valid_versions
      FROM competing GROUP BY call_ref) c USING (call_ref)
WHERE f.load_ts > c.first_load_ts
