"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads `<folder>/<table>.parquet`, runs its operators and returns a
DataFrame; jobs that produce a table write it below the session's shared
folder (`spark.checkpoint.dir`) and return what they wrote, read back.
Where SQL can state a job's result, the module holding the job also holds
that SQL as a constant, used by the tests as an independent check.
"""
