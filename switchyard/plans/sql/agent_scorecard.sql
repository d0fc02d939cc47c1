SELECT call_date, manager_id, manager_name, agent_num, agent_name, calls_handled, avg_handle_time_sec,
       resolution_rate, rank_within_team_by_volume, rank_within_team_by_speed
FROM ranked_scorecard
