{{gold_job}} ORDER BY symbol, month
