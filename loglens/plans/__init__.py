"""Jobs: the operators bound to concrete input tables.

Each public job function takes ``(spark, data_dir, ...)`` where ``data_dir``
holds the input tables as ``<name>.parquet``; extra keyword parameters carry the
job's settings with their usual defaults.  Jobs return lazy DataFrames; jobs
whose purpose is to write files do so and return the written data read back.
"""
