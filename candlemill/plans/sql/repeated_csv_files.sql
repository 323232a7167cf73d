SELECT sha256(content) AS digest, strlen(content)::INT AS bytes, count(*) AS copies,
       min(file_id) AS first_file_id, max(file_id) AS last_file_id, arg_min(file_name, file_id) AS first_file_name
FROM csv_files
WHERE content <> ''
GROUP BY content
HAVING copies > 1
