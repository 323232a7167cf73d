SELECT history_rows.*, error, '2025-01-01T00:00:00.000000+00:00' AS timestamp
FROM history_rows JOIN ({{validated_history}}) USING (line_no)
WHERE error IS NOT NULL
