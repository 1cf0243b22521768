"""Study jobs: each query function takes (spark, folder) plus parameters and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Where a job's result
can be stated in SQL, the module keeps that SQL beside the job as a constant,
written for DuckDB over views named like the tables; the tests compare the
two.
"""
