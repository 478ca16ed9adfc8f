"""Expose every result of the library as a query function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables, each stored as ``NAME.parquet`` or ``NAME.csv``. Queries
that write files use a new directory under ``spark.checkpoint.dir``; call the job in ``plans`` or
``streaming`` directly to choose the output path.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds the
equivalent DuckDB statement. The tests compare each query against this reference SQL.
"""
