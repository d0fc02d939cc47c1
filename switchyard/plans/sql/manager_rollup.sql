SELECT call_date, manager_id, manager_name, team_calls_handled, active_agents, team_avg_handle_time_sec,
       team_resolution_rate, team_rank_by_volume
FROM ranked_rollup
