"""Batch jobs.

Each module defines DataFrame transformations, followed by the `JOBS` built from them. A job is
called as `job(spark, data_dir)`, where `data_dir` contains the source tables. Jobs that write
output also accept `lake_dir`; if it is omitted, they write to a new lake in the shared directory.
"""
