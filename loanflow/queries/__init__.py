"""Entry points for all jobs and reports, each taking a session and a directory of source tables.

Queries that store results write them under `output_dir`, which defaults to a new directory in the
session's shared workspace. `sql/` contains reference SQL for the queries with exact results.
"""
