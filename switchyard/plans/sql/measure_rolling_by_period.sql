, active AS (
    SELECT agent_num, call_date, sum(duration_sec) / count(*) AS mean FROM fact GROUP BY ALL
),
weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', call_date) AS DATE) AS week_start FROM fact
),
periods AS (
    SELECT week_start, week_start AS first_date, week_start + 6 AS last_date FROM weeks
    UNION ALL
    SELECT NULL, min(call_date) - 30, max(call_date) + 30 FROM fact
),
contexts AS (
    SELECT a.agent_num, p.* FROM (SELECT DISTINCT agent_num FROM fact UNION ALL SELECT NULL) a CROSS JOIN periods p
),
measured AS (
    SELECT c.agent_num, c.week_start, CAST(c.last_date AS DATE) AS last_date,
        (SELECT avg(d.mean) FROM (
            SELECT sum(f.duration_sec) / count(*) AS mean FROM fact f
            WHERE (c.agent_num IS NULL OR f.agent_num = c.agent_num) AND f.call_date BETWEEN c.last_date - 6 AND c.last_date
            GROUP BY f.call_date) d) AS rolling_7day_avg_handle_time,
        (SELECT CASE WHEN count(DISTINCT f.agent_num) = 1 THEN min(f.agent_num) END FROM fact f
         WHERE (c.agent_num IS NULL OR f.agent_num = c.agent_num) AND f.call_date BETWEEN c.first_date AND c.last_date) AS only_agent
    FROM contexts c
),
latest AS (
    SELECT m.agent_num, m.week_start, a.mean,
        row_number() OVER (PARTITION BY m.agent_num, m.week_start ORDER BY a.call_date DESC) AS n
    FROM measured m JOIN active a ON a.agent_num = m.only_agent AND a.call_date <= m.last_date
),
row_means AS (SELECT agent_num, week_start, avg(mean) AS mean FROM latest WHERE n <= 7 GROUP BY ALL)
SELECT m.agent_num, m.week_start, m.last_date, m.rolling_7day_avg_handle_time, r.mean AS rolling_7row_avg_handle_time
FROM measured m LEFT JOIN row_means r
  ON r.agent_num IS NOT DISTINCT FROM m.agent_num AND r.week_start IS NOT DISTINCT FROM m.week_start
WHERE m.rolling_7day_avg_handle_time IS NOT NULL OR r.mean IS NOT NULL
