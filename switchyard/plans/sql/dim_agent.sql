SELECT agent_num, agent_name, manager_id, manager_assignment_status FROM dim_agent
