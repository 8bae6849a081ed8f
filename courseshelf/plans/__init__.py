"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables (see ``sources.inputs``). Queries that run a job use
new scratch tables and return the job's stored output, so the inputs are never modified.
"""
