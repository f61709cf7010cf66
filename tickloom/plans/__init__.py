"""Named queries: functions of ``(spark, data_dir)`` over a directory of the collector's tables.

Each query wires :class:`tickloom.sources.tables.Tables` to the operators, jobs or streams that
implement it. Queries that write output use a new directory under ``spark.checkpoint.dir``, then
read that output back and return it. A ``.sql`` file next to a query holds its DuckDB equivalent.
"""
