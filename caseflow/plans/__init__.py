"""Runnable jobs: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of landed Parquet tables (``report_messages``,
``supply_messages``, ``feed_pages``, ``history_responses``,
``consumer_offsets``).  Jobs whose result is a keyed table write it below the
session's ``spark.checkpoint.dir`` and return the table as written.
"""
