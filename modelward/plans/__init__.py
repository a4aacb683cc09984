"""Batch jobs. Each takes ``(spark, data_dir)``, reads the declared tables and returns a DataFrame.

Jobs that write output also take ``output_dir`` and write their artefacts to named subfolders of
it. It defaults to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent DuckDB queries, which the tests use as reference implementations.
"""
