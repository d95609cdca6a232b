"""Shared inputs for the named jobs: tables, the raw lake and the curated tables."""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import FEEDS, Feed
from fleetlake.operators.curate import curated_rows, validate_all
from fleetlake.operators.dedup import keep_first
from fleetlake.session import new_work_dir, prepare_session, work_root
from fleetlake.sinks.lake import LakeLayout
from fleetlake.sources.files import list_all_files
from fleetlake.sources.messages import table_source
from fleetlake.streaming.ingest import ingest_all

MESSAGES = "feed_messages"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, stored as ``<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered feed messages, as a batch."""
    return read_table(spark, tables_dir, MESSAGES)


# One raw lake per (work root, tables folder) in this process; each feed is ingested into
# it on first use and again when message files were added. The ingest is checkpointed, so it
# only processes new files.
_LAKES: dict[tuple[str, str], LakeLayout] = {}
_INGESTED: dict[tuple[str, str], dict[str, str]] = {}
# Jobs may run from several threads of one session; shared lake steps run one at a time.
_LOCK = threading.RLock()


def _key(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    prepare_session(spark)
    return (work_root(spark), tables_dir.rstrip("/"))


def _state(spark: SparkSession, tables_dir: str) -> str:
    """A digest of the message files there are now; it changes when messages arrive."""
    found = sorted(list_all_files(spark, f"{tables_dir.rstrip('/')}/{MESSAGES}.parquet"))
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def waiting_bytes(spark: SparkSession, tables_dir: str) -> int:
    """The size of the message files that a new stream finds."""
    return sum(size for _, _, size in list_all_files(spark, f"{tables_dir.rstrip('/')}/{MESSAGES}.parquet"))


def lake_for(spark: SparkSession, tables_dir: str) -> LakeLayout:
    """The lake folder that holds what the jobs derive from ``tables_dir``."""
    key = _key(spark, tables_dir)
    with _LOCK:
        if key not in _LAKES:
            _LAKES[key] = LakeLayout(new_work_dir(spark, "lake"))
        return _LAKES[key]


def raw_lake(spark: SparkSession, tables_dir: str, feeds: tuple[Feed, ...] = FEEDS,
             refresh: bool = False) -> LakeLayout:
    """The raw lake fed from ``tables_dir``'s messages, with ``feeds`` ingested.

    When messages arrived since the last call, or with ``refresh``, the feeds' ingest runs again
    from its checkpoints and lands only those.
    """
    key, state = _key(spark, tables_dir), _state(spark, tables_dir)
    lake = lake_for(spark, tables_dir)
    with _LOCK:
        done = _INGESTED.setdefault(key, {})
        missing = tuple(f for f in feeds if refresh or done.get(f.name) != state)
        if missing:
            ingest_all(spark, table_source(key[1], MESSAGES, spark), lake, missing)
            done.update({f.name: state for f in missing})
    return lake


def raw_rows(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The rows of one feed's raw lake folder, read in place."""
    lake = raw_lake(spark, tables_dir, (feed,))
    return spark.read.schema(feed.raw).parquet(lake.data(feed.name))


def all_raw_rows(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The raw lake rows of every feed by topic.

    All feeds are ingested at the same time. The messages of one feed often stand in few files, which keep
    only few cores busy.
    """
    raw_lake(spark, tables_dir, FEEDS)
    return {f.topic: raw_rows(spark, tables_dir, f) for f in FEEDS}


# The schema of each validated table: without messages it has no files that could tell.
_VALIDATED: dict[str, T.StructType] = {}


def validated(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """The feed's validated table (curated and quarantined rows, split by ``accepted``).

    All feeds are validated in one pass over the messages and written once per lake,
    partitioned by ``topic`` and ``accepted``: a reader of one feed, or of one side,
    prunes every other folder, and no message is parsed twice. The folder belongs to
    this lake and the messages there are now: later ones give a new folder, and a write
    interrupted by a failure is simply redone.
    """
    path = lake_for(spark, tables_dir).area(f"validated/{_state(spark, tables_dir)}")
    with _LOCK:
        if path not in _VALIDATED:
            rows = validate_all(messages(spark, tables_dir), FEEDS)
            rows.write.mode("overwrite").partitionBy("topic", "accepted").parquet(path)
            _VALIDATED[path] = rows.schema
    return spark.read.schema(_VALIDATED[path]).parquet(path).where(F.col("topic") == feed.topic)


_UNIQUE: set[str] = set()


def curated(spark: SparkSession, tables_dir: str, feed: Feed, unique: bool = False,
            with_envelope: bool = False) -> DataFrame:
    """Curated rows of a feed; with ``unique``, one row per id (its first delivery).

    The one-row-per-id table is computed once per lake (one shuffle on the id) and
    reread by every report that needs it.
    """
    rows = curated_rows(validated(spark, tables_dir, feed), feed, with_envelope=True)
    if unique:
        path = lake_for(spark, tables_dir).area(f"curated_unique/{_state(spark, tables_dir)}/{feed.name}")
        with _LOCK:
            if path not in _UNIQUE:
                keep_first(rows, ["id"], ["partition", "offset"]).write.mode("overwrite").parquet(path)
                _UNIQUE.add(path)
        rows = spark.read.schema(rows.schema).parquet(path)
    if not with_envelope:
        rows = rows.drop("topic", "partition", "offset")
    return rows
