{{daily_rerun_job}}
