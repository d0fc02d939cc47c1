SELECT winning_source AS source, CAST(count(*) AS BIGINT) AS calls FROM fact_first GROUP BY winning_source
