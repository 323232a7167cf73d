{{gold_job}}
