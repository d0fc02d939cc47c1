SELECT call_date, unmapped_call_count, unmapped_agent_count FROM unmapped_days WHERE unmapped_call_count > 0
