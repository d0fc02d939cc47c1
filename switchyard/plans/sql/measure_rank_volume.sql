SELECT year_num, iso_week, agent_num, manager_id, calls_handled,
       CAST(rank() OVER (PARTITION BY year_num, iso_week, manager_id ORDER BY calls_handled DESC) AS INTEGER) AS rank_within_team_by_volume
FROM (SELECT year_num, iso_week, agent_num, manager_id, CAST(count(*) AS BIGINT) AS calls_handled
      FROM model GROUP BY year_num, iso_week, agent_num, manager_id)
