"""Helpers shared by the text operators: checked broadcasts and columns with free names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import new_work_dir, prepare_session, work_root

#: Ids that fit a broadcast hash table of some tens of MB; beyond it, tables are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table into the shared work folder and read it back: the result is computed once,
    and a lost executor costs no more than the read."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ready(spark: SparkSession) -> SparkSession:
    """Apply the session settings and make sure that a shared work folder is known."""
    prepare_session(spark)
    work_root(spark)
    return spark


def only_ids(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows whose id is in ``ids`` (one column of that name, materialised), or with
    ``how="left_anti"`` the others. The ids are broadcast only when there are few."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, column, how)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null as empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def small(df: DataFrame) -> DataFrame:
    """The (materialised) table, marked for a broadcast if it has few rows; else as it is."""
    return F.broadcast(df) if df.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else df


def with_unidentified(result: DataFrame, rows: DataFrame, id_column: str) -> DataFrame:
    """The result and, for each row without an id, one that holds nothing else either."""
    return result.unionByName(rows.where(F.col(id_column).isNull()).select(id_column), allowMissingColumns=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores before it if the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
