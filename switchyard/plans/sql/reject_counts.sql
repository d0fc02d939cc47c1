SELECT f.source_system, CAST(count(c.reject_reason) AS BIGINT) AS bad_rows
FROM (VALUES ('north_east'), ('west_south'), ('enterprise'), ('qa_corrections')) AS f(source_system)
LEFT JOIN checked c ON c.source_system = f.source_system AND c.reject_reason IS NOT NULL
GROUP BY f.source_system
