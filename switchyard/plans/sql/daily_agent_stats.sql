SELECT agent_num, call_date, daily_avg_handle_time FROM daily_stats
