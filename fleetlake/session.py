"""Session settings and the shared work folder.

The library never builds its own session: callers pass one in. ``prepare_session``
applies the SQL settings the jobs rely on (UTC session zone, adaptive execution,
microsecond Parquet timestamps) at run time. ``work_root`` returns the shared folder
named by ``spark.checkpoint.dir``; lakes, checkpoints and lineage cuts live under it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Event times carry no zone; every date and hour in the jobs is a UTC one.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # INT96 timestamps cannot use row-group statistics; micros can.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Where a JSON object repeats a name, the last one counts, as in every other reader here.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Streaming state lives in RocksDB (off the JVM heap, spilling to local disk) unless the
# session already names a state store provider.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the run-time SQL settings the jobs depend on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # An explicit None default tells an unset provider from one set to Spark's own default.
    if spark.conf.get(STATE_STORE_KEY, None) is None and not spark.sparkContext.getConf().get(
            STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    return spark


#: Waiting input for each partition of a stream's state.
STATE_PARTITION_BYTES = 32 << 20


@contextmanager
def state_for(spark: SparkSession, waiting: int) -> Iterator[None]:
    """Streams started inside get as many state partitions as ``waiting`` bytes of input need, at most the session's own number.

    Every partition of every stateful step has a RocksDB store, which takes several MB of disk and some time to open however
    little it holds. A join keeps both its sides in one store instead of four, and zstd makes the stored rows smaller.
    """
    needed = max(spark.sparkContext.defaultParallelism, -(-waiting // STATE_PARTITION_BYTES))
    settings = {"spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), needed))}
    if spark.conf.get(STATE_STORE_KEY, None) == ROCKSDB_PROVIDER:
        settings |= {"spark.sql.streaming.join.stateFormatVersion": "3", "spark.sql.streaming.stateStore.rocksdb.compression": "zstd"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for lakes, checkpoints and lineage cuts.

    It is the session's checkpoint directory (``spark.checkpoint.dir``). When none is
    set and Spark runs in local mode, a fresh private folder is created and set, as a
    test run would; on a cluster an unset directory is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
