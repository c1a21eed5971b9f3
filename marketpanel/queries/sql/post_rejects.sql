WITH {{payloads}}
SELECT source_table, seq, fetched_at, native_id, reject_reason, length(body) AS text_length
FROM texts WHERE reject_reason IS NOT NULL
