SELECT year_num, iso_week, manager_id, team_calls_handled,
       CAST(rank() OVER (PARTITION BY year_num, iso_week ORDER BY team_calls_handled DESC) AS INTEGER) AS team_rank_by_volume
FROM (SELECT year_num, iso_week, manager_id, CAST(count(*) AS BIGINT) AS team_calls_handled
      FROM model WHERE title IS NOT NULL GROUP BY year_num, iso_week, manager_id)
