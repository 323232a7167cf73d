"""Named queries: functions that take a SparkSession and a folder of input tables and return a DataFrame.

Each query applies operators or jobs to the tables described in `candlemill.sources.tables`. Any writes go
to a scratch lake in the cluster's shared folder; the input is never modified.
"""
