SELECT * EXCLUDE (origin) FROM ({{fetch_history_job}})
