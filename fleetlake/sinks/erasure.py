"""A table of files from which rows can be erased for good.

A version is a small file that lists the table's data files. An erasure finds the rows, writes what is left of the files
that hold them into new files, lists those instead of the old ones, and then deletes the old ones. Readers take the
files of one version, so they see all rows that were there before or all that are left.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.sinks.lake import delete_file, list_children, read_text_file, write_text_file


class ErasableTable:
    """Rows in files, dealt out by their value of ``together``, so that rows that are erased together stand in few files.

    A value that very many rows share is spread over several files.
    """

    def __init__(self, spark: SparkSession, path: str, together: Column):
        self.spark, self.path, self.together = spark, path.rstrip("/"), together
        self._made: set[str] = set()
        #: Files with erased rows that an earlier run wrote. They aren't part of the table any more, and their owner has to delete them.
        self.to_delete: list[str] = []

    def _version(self) -> tuple[int, T.StructType | None, list[str]]:
        found = [n for n in list_children(self.spark, f"{self.path}/versions") if n.endswith(".json")]
        if not found:
            return 0, None, []
        saved = json.loads(read_text_file(self.spark, f"{self.path}/versions/{max(found)}"))
        return int(max(found)[2:-5]), T.StructType.fromJson(saved["schema"]), saved["files"]

    def _publish(self, rows: DataFrame, version: int, schema: T.StructType, kept: list[str]) -> None:
        folder = f"data/v={version:012d}"
        # Unlike ranges, this needs no sample of the rows, for which they would be read and computed twice.
        dealt = rows.withColumn("_together", F.hash(self.together)).hint("rebalance", "_together").drop("_together")
        dealt.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        new = [f"{folder}/{n}" for n in list_children(self.spark, f"{self.path}/{folder}") if n.endswith(".parquet")]
        self._made.update(new)
        write_text_file(self.spark, f"{self.path}/versions/v={version:012d}.json",
                        json.dumps({"schema": json.loads(schema.json()), "files": kept + new}))

    def _rows(self, schema: T.StructType, files: list[str]) -> DataFrame:
        """Rows of the given files, each with its file and place."""
        rows = self.spark.read.schema(schema).parquet(*(f"{self.path}/{f}" for f in files))
        return rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    def read(self) -> DataFrame:
        """The current rows. The table must have had some."""
        _, schema, files = self._version()
        return self._rows(schema, files).drop("_file", "_row") if files else self.spark.createDataFrame([], schema)

    def add(self, rows: DataFrame) -> None:
        """Add rows, in files of their own."""
        version, _, files = self._version()
        self._publish(rows, version + 1, rows.schema, files)

    def erase(self, find: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Erase the rows that ``find`` returns; None if there are none.

        ``find`` gets all rows with the columns ``_file`` and ``_row`` and returns those two and what a report needs, a row
        as often as it likes. The result is what it returned, kept beside the table.
        """
        version, schema, files = self._version()
        if not files:
            return None
        log = f"{self.path}/erased/v={version + 1:012d}"
        found = find(self._rows(schema, files))
        found.write.mode("overwrite").parquet(log)
        found = self.spark.read.schema(found.schema).parquet(log)
        names = {r[0] for r in found.select("_file").distinct().collect()}  # files, not rows
        if not names:
            return None
        touched = [f for f in files if f.rsplit("/", 1)[-1] in names]
        left = self._rows(schema, touched).join(found.select("_file", "_row").distinct(), ["_file", "_row"], "left_anti")
        self._publish(left.select(*schema.names), version + 1, schema, [f for f in files if f not in set(touched)])
        for file in touched:
            if file in self._made:
                delete_file(self.spark, f"{self.path}/{file}")
            else:
                self.to_delete.append(file)
        return found
