"""Batch jobs that read inputs, apply operators and write results.

Every job can be called as `job(spark, data_dir)`, where `data_dir` contains the input tables. Jobs
that write output also take `out_dir`, the warehouse directory. If it is omitted, they use a scratch
directory that exists until the application ends.
"""
