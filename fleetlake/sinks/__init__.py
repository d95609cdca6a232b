"""Sinks: the Parquet lake, the catalog and warehouse, exports and snapshot tables."""
