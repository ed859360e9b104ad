"""Jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``batch`` holds read-only jobs, ``loads`` the jobs that also write tables,
and ``velolog.streaming`` the Structured Streaming jobs.
"""
