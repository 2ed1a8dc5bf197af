"""Job definitions: functions that take ``(spark, data_dir, **options)`` and return a DataFrame.

Each job is also a subcommand of ``python -m tabwarden``. Jobs that write output accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain equivalent DuckDB queries that the tests use as reference implementations.
"""
