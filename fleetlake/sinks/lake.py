"""The Parquet lake: layout, storage settings and the streaming append sink.

A lake root holds ``data/<feed>`` (one unpartitioned Parquet folder per feed, written
by a streaming file sink with its ``_spark_metadata`` log) and ``checkpoints/<feed>``
(one checkpoint per streaming query). The root is any Hadoop URI: a local or shared
file system, or an S3-compatible store configured with ``ObjectStore``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible store (AWS S3, MinIO, ...).

    Credentials are best left to the cluster's credential provider chain; pass keys
    only when the store needs static ones.
    """

    endpoint: str = "s3.amazonaws.com"
    region: str = "us-east-1"
    path_style: bool = False
    tls: bool = True
    access_key: str | None = None
    secret_key: str | None = None

    def hadoop_settings(self) -> dict[str, str]:
        conf = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.endpoint.region": self.region,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
            "fs.s3a.connection.ssl.enabled": str(self.tls).lower(),
        }
        if self.access_key and self.secret_key:
            conf["fs.s3a.access.key"] = self.access_key
            conf["fs.s3a.secret.key"] = self.secret_key
        return conf


@dataclass(frozen=True)
class LakeLayout:
    """Folder layout under a lake root."""

    root: str

    def data(self, feed: str) -> str:
        return f"{self.root}/data/{feed}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def area(self, name: str) -> str:
        """Any other named area of the lake (curated tables, exports, snapshots...)."""
        return f"{self.root}/{name}"


def lake_location(spark: SparkSession, root: str, store: ObjectStore | None = None) -> LakeLayout:
    """Point the lake at ``root``; with ``store``, apply its S3A settings to the session."""
    if store is not None:
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for key, value in store.hadoop_settings().items():
            hadoop.set(key, value)
    return LakeLayout(root.rstrip("/"))


# --- Hadoop file system helpers -------------------------------------------------------

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if not dirs_only or s.isDirectory()]


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, False)


def count_data_files(spark: SparkSession, path: str) -> int:
    """Visible data files directly in ``path`` (names not starting with ``_`` or ``.``)."""
    return sum(1 for n in list_children(spark, path) if not n.startswith(("_", ".")))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a saved mark), replacing any old one by a rename over it, which is
    atomic where the file system's own rename is."""
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# --- Streaming sink -------------------------------------------------------------------

def check_sink_pairing(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint aimed at a sink folder that already holds output.

    A new checkpoint would restart batch ids at 0 and the sink log would silently skip
    them, losing rows. Resuming needs the checkpoint that wrote the folder.
    """
    fresh = not path_exists(spark, f"{checkpoint}/commits") and not path_exists(
        spark, f"{checkpoint}/offsets")
    used = path_exists(spark, f"{path}/_spark_metadata") or count_data_files(spark, path) > 0
    if fresh and used:
        raise RuntimeError(
            f"sink folder {path} already holds output but checkpoint {checkpoint} is new; "
            "resume with the checkpoint that wrote it or use an empty folder")


def write_lake(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
               query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with its own checkpoint; returns the running query.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, e.g.
    ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``.
    """
    check_sink_pairing(df.sparkSession, path, checkpoint)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def scan_lake(spark: SparkSession, lake: LakeLayout, feed) -> DataFrame:
    """A feed's lake folder read in place, with the feed's raw schema (through the sink's log)."""
    return spark.read.schema(feed.raw).parquet(lake.data(feed.name))
