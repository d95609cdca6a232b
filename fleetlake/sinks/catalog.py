"""Catalog and warehouse: register lake folders as tables and load them into a warehouse.

``crawl_catalog`` plays the crawler: it finds the feed folders under a lake data root,
reads each folder's Parquet schema (merging schemas across files) and creates or
updates one external table per folder. ``load_warehouse`` copies catalog tables into
managed warehouse tables and verifies each copy by reading it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from fleetlake.sinks.export import COMPACTED_FROM, COMPACTED_TO, copy_new_files
from fleetlake.sinks.lake import list_children

CATALOG_COLUMNS = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("type", T.StringType()),
])


def _folder_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Merged Parquet schema of a folder, or None when it holds no Parquet data."""
    try:
        schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException:
        return None
    return schema if schema.fields else None


def _qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


class ForeignTable(RuntimeError):
    """A managed table already has the name that a lake folder would get."""


def _same_folder(one: str, other: str) -> bool:
    return one.rstrip("/").split(":", 1)[-1] == other.rstrip("/").split(":", 1)[-1]


def _reads_copy_of(spark: SparkSession, name: str, location: str, path: str) -> bool:
    """Whether the table at ``location`` reads the compacted copy of ``path``."""
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return (_same_folder(properties.get(COMPACTED_TO, ""), location)
            and _same_folder(properties.get(COMPACTED_FROM, ""), path))


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   schema: T.StructType) -> None:
    """Create the external table, or update it: new columns are added at the end, a moved
    folder re-points it, and cached metadata is refreshed. A table that reads a compacted copy of
    the folder goes on reading it, with the files that came since. No table is ever dropped; a
    managed one of the same name belongs to someone else and stops the crawl."""
    name = _qualified(database, table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        known = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if known.get("Type") != "EXTERNAL":
            raise ForeignTable(f"{database}.{table} isn't an external table")
        location = known.get("Location", "")
        if not _same_folder(location, path):
            if _reads_copy_of(spark, name, location, path):
                copy_new_files(spark, path, location, schema)
            else:
                spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{COMPACTED_FROM}', '{COMPACTED_TO}')")
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet", schema=schema)
    else:
        known = {f.name for f in spark.table(name).schema.fields}
        added = [f for f in schema.fields if f.name not in known]
        if added:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(f"{database}.{table}")


def table_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """``(table, column, position, type)`` for the given catalog tables, in stored order."""
    rows = []
    for t in tables:
        for i, f in enumerate(spark.table(_qualified(database, t)).schema.fields, start=1):
            rows.append((t, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, CATALOG_COLUMNS)


def crawl_catalog(spark: SparkSession, data_root: str, database: str = "default") -> DataFrame:
    """Register one table per Parquet folder under ``data_root``; returns their columns."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = []
    for name in sorted(list_children(spark, data_root, dirs_only=True)):
        if name.startswith(("_", ".")):
            continue
        path = f"{data_root.rstrip('/')}/{name}"
        schema = _folder_schema(spark, path)
        if schema is None:
            continue
        register_table(spark, database, name, path, schema)
        tables.append(name)
    return table_columns(spark, database, tables)


LOAD_REPORT = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("schema_matches", T.BooleanType()),
])


class WarehouseLoadError(RuntimeError):
    """A loaded table did not read back with the catalog table's schema and row count."""


def load_warehouse(spark: SparkSession, tables: list[str], source_db: str = "default",
                   target_db: str = "warehouse", location: str | None = None) -> DataFrame:
    """Copy each catalog table, whole, into ``target_db`` (replacing earlier contents) and
    verify it by reading back: same columns and types in order, same row count.

    The report is built for every table first; any mismatch then fails the job.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target_db}`{where}")
    report = []
    for t in tables:
        src = spark.table(_qualified(source_db, t))
        src.write.mode("overwrite").format("parquet").saveAsTable(f"{target_db}.{t}")
        spark.catalog.refreshTable(f"{target_db}.{t}")
        back = spark.table(_qualified(target_db, t))
        same = [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in src.schema.fields]
        report.append((t, back.count(), same, src.count()))
    out = spark.createDataFrame([r[:3] for r in report], LOAD_REPORT)
    bad = [r[0] for r in report if not r[2] or r[1] != r[3]]
    if bad:
        out.show(truncate=False)
        raise WarehouseLoadError(f"warehouse copies do not match their catalog tables: {bad}")
    return out
