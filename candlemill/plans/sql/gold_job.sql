SELECT * EXCLUDE (bars) FROM ({{monthly_metrics}})
