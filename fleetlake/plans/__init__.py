"""Named jobs over a folder of tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``: it reads the tables it
needs from ``tables_dir`` (one Parquet file per table, ``<name>.parquet``), runs the
library's operators and returns the result. Jobs that land data first (the lake,
curated tables, exports) write under the session's work root.
"""
