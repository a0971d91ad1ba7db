"""Ready-to-run jobs for a health plan's data team, which also serve as usage examples for the library.

Every job takes a Spark session and the directory containing the plan's tables (see `rowkeep.jobs.dataset`), and returns
a DataFrame. Jobs that load or modify data do so in a new warehouse under `spark.checkpoint.dir` and never write to
their input. Where a job's result can be expressed in SQL, an equivalent DuckDB query is defined next to it, and the
tests compare the two.
"""
