SELECT source, seq, reason, record_key, record_value, ts
FROM checked_records
WHERE reason IS NOT NULL
