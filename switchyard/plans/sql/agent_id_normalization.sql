SELECT AgentID AS agent_id_raw, TRY_CAST(regexp_extract(AgentID, '([0-9]+)', 1) AS INTEGER) AS agent_num,
       CAST(count(*) AS BIGINT) AS feed_rows
FROM lines WHERE AgentID IS NOT NULL GROUP BY AgentID
