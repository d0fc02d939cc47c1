SELECT call_date, manager_id, agent_num, calls_handled, avg_handle_time_sec, resolution_rate, rank_within_team_by_volume
FROM ranked_scorecard WHERE call_date = (SELECT min(call_date) FROM fact)
