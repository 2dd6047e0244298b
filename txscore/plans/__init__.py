"""Named queries over a directory of warehouse tables, each a function of ``(spark, tables)``.

A query passes tables to operators or jobs. Queries that write data also accept ``output``, which defaults
to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB SQL reference
implementations for the corresponding query module, as an independent check.
"""
