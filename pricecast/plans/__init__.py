"""Queries over a folder of stored tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per table. Jobs that must
store results write them to fresh locations under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
