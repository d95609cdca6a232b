"""Average speed per device since a date: the lake's headline question.

``filter_since`` keeps rows at or after midnight of a date, as a plain comparison on
the stored column so the bound folds to a timestamp literal and reaches the Parquet
scan (row groups outside it are skipped; partition folders too, when the lake is
partitioned by ``event_date``). The aggregate is a partial-then-final hash aggregate:
each task pre-aggregates its devices, so a device sending a third of all rows costs
one small partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The cutoff the flagship report uses.
FLAGSHIP_SINCE = "2025-11-18"


def since_bound(date: str | dt.date) -> Column:
    """Midnight (UTC) of ``date`` as a timestamp literal."""
    return F.lit(dt.datetime.combine(dt.date.fromisoformat(str(date)), dt.time(), dt.timezone.utc))


def filter_since(df: DataFrame, date: str | dt.date, column: str = "timestamp",
                 partition_column: str | None = None) -> DataFrame:
    """Rows whose ``column`` is at or after midnight of ``date``; NULL times drop out.

    With ``partition_column`` (a date column the folder is partitioned by), the same
    bound is applied to it too so whole folders are pruned.
    """
    out = df.where(F.col(column) >= since_bound(date))
    if partition_column:
        out = out.where(F.col(partition_column) >= F.lit(dt.date.fromisoformat(str(date))))
    return out


def avg_speed_by_device(df: DataFrame, since: str | dt.date = FLAGSHIP_SINCE) -> DataFrame:
    """``(deviceId, avg_speed)`` over rows since ``since``.

    NULL speeds are ignored; a NULL device is its own group; repeated deliveries count
    as often as they were stored.
    """
    return (filter_since(df, since)
            .groupBy("deviceId")
            .agg(F.avg("speed").alias("avg_speed")))


# The same question as SQL over the catalog table of the vehicle feed.
AVG_SPEED_SQL = """
SELECT deviceId, avg(speed) AS avg_speed
FROM {table}
WHERE timestamp >= TIMESTAMP '{since} 00:00:00'
GROUP BY deviceId
"""


def avg_speed_by_device_sql(spark: SparkSession, table: str = "vehicle_data",
                            since: str = FLAGSHIP_SINCE) -> DataFrame:
    """The flagship answered by Spark SQL over a catalog table."""
    return spark.sql(AVG_SPEED_SQL.format(table=table, since=since))
