"""Database tables: incremental copies in parallel ranges, and replay-safe upserts.

The copy reads ``after < column <= high`` as several predicates, one per time range,
so Spark opens one connection per range and reads them in parallel. The upsert
writes each batch to a staging table, then runs one MERGE from staging into the
target inside a single database transaction, keyed by the target's key columns:
replaying a batch rewrites the same rows with the same values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, after: dt.datetime | None, high: dt.datetime, parts: int,
                     low: dt.datetime | None = None) -> list[str]:
    """SQL predicates splitting ``after < column <= high`` into ``parts`` time ranges.

    Without ``after``, the first range is open below (``column <= ...``); ``low`` sets
    where the even split starts (default: ``after``, else one day before ``high``).
    """
    start = after or low or (high - dt.timedelta(days=1))
    step = (high - start) / parts
    bounds = [start + step * i for i in range(parts)] + [high]
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    preds = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        upper = f"{column} <= TIMESTAMP '{hi.strftime(fmt)}'"
        if i == 0 and after is None:
            preds.append(upper)
        else:
            preds.append(f"{column} > TIMESTAMP '{lo.strftime(fmt)}' AND {upper}")
    return preds


def least_time(spark: SparkSession, url: str, table: str, column: str, like: dt.datetime,
               properties: dict | None = None) -> dt.datetime | None:
    """The table's least ``column``, in the zone of ``like``; None when there are no rows."""
    query = f"(SELECT MIN({column}) AS low FROM {table}) least_time"
    micros = spark.read.jdbc(url, query, properties=properties or {}).select(F.unix_micros("low")).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=like.tzinfo) + dt.timedelta(microseconds=micros)


def read_jdbc_incremental(spark: SparkSession, url: str, table: str, column: str,
                          after: dt.datetime | None, high: dt.datetime, parts: int = 8,
                          properties: dict | None = None) -> DataFrame:
    """Rows of a database table with ``after < column <= high``, read in ``parts`` ranges.

    A first copy (no ``after``) splits the time from the table's oldest row on, so its history
    is spread over all connections.
    """
    low = least_time(spark, url, table, column, high, properties) if after is None else None
    if low is not None and low >= high:
        low = None
    return spark.read.jdbc(url, table, predicates=range_predicates(column, after, high, parts, low),
                           properties=properties or {})


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """A standard SQL MERGE upserting ``staging`` into ``target`` by ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    rest = [c for c in columns if c not in keys]
    sets = ", ".join(f"{c} = s.{c}" for c in rest)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_jdbc_batch(batch: DataFrame, url: str, target: str, keys: list[str],
                      properties: dict | None = None) -> None:
    """Write one batch to ``<target>_staging`` and MERGE it into ``target`` in one transaction.

    Meant for ``foreachBatch``; the batch should hold one row per key (dedup first).
    """
    props = properties or {}
    staging = f"{target}_staging"
    batch.write.jdbc(url, staging, mode="overwrite", properties=props)
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, keys, batch.columns))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def write_jdbc_stream(df: DataFrame, url: str, target: str, keys: list[str], checkpoint: str,
                      order: list[str] | None = None, properties: dict | None = None, trigger: dict | None = None):
    """Stream rows into a database table: each micro-batch keeps the last row per key (by
    ``order``) and is upserted through a staging table and one MERGE."""
    from fleetlake.operators.dedup import keep_last

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = keep_last(batch, keys, order) if order else batch
        upsert_jdbc_batch(rows, url, target, keys, properties)

    return (df.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
