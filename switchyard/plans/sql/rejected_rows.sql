SELECT source_system, ExportRow AS export_row, CallRef, AgentID, CallDate, StartTime, DurationSec, Reason,
       Resolved, LoadTimestamp, reject_reason
FROM checked WHERE reject_reason IS NOT NULL
