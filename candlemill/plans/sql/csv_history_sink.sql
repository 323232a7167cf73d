SELECT * EXCLUDE (origin) FROM ({{fetch_history_job}}) WHERE origin = 'fetched'
