"""Batch jobs that read the exports, compute facts, reports and models, and write the results.

Every job takes a Spark session and the directory of exported tables, and returns a DataFrame. Jobs
that write output also take ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``, which exists for the lifetime of the application.
"""
