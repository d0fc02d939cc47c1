SELECT year_num, iso_week, agent_num, manager_id, avg_handle_time_sec,
       CAST(rank() OVER (PARTITION BY year_num, iso_week, manager_id ORDER BY avg_handle_time_sec ASC) AS INTEGER) AS rank_within_team_by_speed
FROM (SELECT year_num, iso_week, agent_num, manager_id, CAST(sum(duration_sec) AS DOUBLE) / count(*) AS avg_handle_time_sec
      FROM model GROUP BY year_num, iso_week, agent_num, manager_id)
