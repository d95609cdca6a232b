"""Vehicle service visits from the workshops' files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.dialects import Dialect, dialect_records

VISITS = ("file string, visit_id bigint, device_id string, started_at timestamp, odometer_km bigint, "
          "workshop string, cost decimal(10,2), note string")
_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def typed_visits(files: DataFrame, dialect: Dialect) -> DataFrame:
    """One row per visit record; numbers and times that can't be read are NULL."""
    rows = dialect_records(files, ["visit_id", "device_id", "started_at", "odometer_km", "workshop", "cost", "note"],
                           dialect)
    started = F.when(F.col("started_at").rlike(_TIME), F.try_to_timestamp("started_at", F.lit("yyyy-MM-dd HH:mm:ss")))
    return rows.select("file", F.col("visit_id").try_cast("bigint").alias("visit_id"), "device_id",
                       started.alias("started_at"), F.col("odometer_km").try_cast("bigint").alias("odometer_km"),
                       "workshop", F.col("cost").try_cast("decimal(10,2)").alias("cost"), "note")
