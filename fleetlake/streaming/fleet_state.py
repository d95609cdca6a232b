"""Keeps the live state of every vehicle as messages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.curate import validate_all
from fleetlake.operators.fleet_state import STATE_FEEDS, merged_state, newest_rows
from fleetlake.sinks.snapshots import KeyedTable


def maintain_fleet_state(messages: DataFrame, table: KeyedTable, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of messages into ``table``, one row per vehicle; only parts with new rows are written.

    A batch that stops half-way is done again after a restart; one that was published is skipped.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        new = newest_rows(validate_all(batch, STATE_FEEDS)).persist()
        try:
            table.merge(new, batch_id + 1, lambda known, rows: rows if known is None else merged_state(known.unionByName(rows)))
        finally:
            new.unpersist()

    return (messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
