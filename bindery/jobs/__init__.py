"""Jobs that take DataFrames as input and write to target tables and directories.

Every job is safe to interrupt and rerun. Each has a companion ``(spark, data_dir)`` query that runs
it against a data directory, writes to a scratch warehouse and returns the stored output.
"""
