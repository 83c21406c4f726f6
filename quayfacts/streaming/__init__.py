"""Structured Streaming jobs that incrementally update tables as export files arrive.

Every job reads a file stream, maintains its result in ``<output_dir>/table`` and returns that
table. By default it processes the available files and stops; with ``poll_every`` it keeps
polling for new ones. Rerunning with the same ``output_dir`` resumes where the job stopped.

Exports arrive weeks late and can repeat rows after any delay, so no watermark would be safe. State is
stored in Parquet tables alongside the result instead of on the executors. The final table is
independent of arrival order and ``files_per_batch``.
"""
