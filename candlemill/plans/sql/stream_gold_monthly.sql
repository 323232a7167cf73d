WITH bronze_bars AS ({{bronze_job}})
{{monthly_metrics}}
