"""Landed files: selection, and ingest of CSV, JSON Lines, text, access logs and bytes.

Operators take a DataFrame of files with ``path, modification_time, length, content``,
the layout of Spark's ``binaryFile`` source (see ``landed_files``), batch or stream.
A file is the unit of landing, so each file's lines are split inside its own row:
numbering lines, binding a CSV header or finding a log's ``#Fields`` directive needs
no shuffle. A single file must fit in a task's memory (the binaryFile limit is 2 GB).
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.json_codec import parse_object
from fleetlake.functions.text import gunzip, split_lines
from fleetlake.functions.times import LOGIN_FORMATS, parse_first_format
from fleetlake.sinks.lake import _fs_and_path

FILE_COLUMNS = ["path", "modification_time", "length", "content"]
# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def landed_files(spark: SparkSession, folder: str, streaming: bool = False, glob: str | None = None) -> DataFrame:
    """Files under ``folder`` (recursively) as ``path, modification_time, length, content``."""
    reader = (spark.readStream if streaming else spark.read).format("binaryFile").option(
        "recursiveFileLookup", "true")
    if streaming:
        reader = reader.schema(BINARY_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def list_all_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """``(uri, modification ms, length)`` of every file under ``root``, hidden ones included."""
    fs, jpath = _fs_and_path(spark, root)
    it = fs.listFiles(jpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getModificationTime()), int(st.getLen())))
    return out


def arrow_location(uri: str):
    """Arrow's file system for a Hadoop URI or path, and the path in it."""
    from pyarrow import fs as pafs

    if "://" not in uri:
        uri = uri.replace("file:", "file://", 1)
    # Hadoop names S3 "s3a"; Arrow names it "s3".
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@F.pandas_udf(T.BinaryType())
def read_file_bytes(uris: pd.Series) -> pd.Series:
    """Whole-file bytes read on the executors through Arrow's file systems (local, HDFS, S3)."""
    def one(uri: str) -> bytes:
        filesystem, path = arrow_location(uri)
        with filesystem.open_input_stream(path) as fh:
            return fh.read()
    return uris.map(one)


def _is_hidden(relative: str) -> bool:
    return any(part.startswith((".", "_")) for part in relative.split("/") if part)


def ingest_binary(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` whole, hidden and empty ones included, with ``path``
    relative to ``root`` (keeping its leading ``/``).

    Visible files come from Spark's ``binaryFile`` source. Spark's file listing skips
    names starting with ``.`` or ``_`` (in-flight uploads, markers), so those are listed
    through the Hadoop file system and read on the executors.
    """
    empty = "path string, modification_time timestamp, length bigint, content binary"
    listing = list_all_files(spark, root)
    if not listing:
        return spark.createDataFrame([], empty)
    prefix = _fs_and_path(spark, root)[1].toUri().getPath().rstrip("/")

    def relative(uri: str) -> str:
        path = uri.split(":", 1)[-1] if not uri.startswith("/") else uri
        path = "/" + path.lstrip("/")
        return path[len(prefix):] if path.startswith(prefix) else path

    hidden = [(u, m, n) for u, m, n in listing if _is_hidden(relative(u))]
    visible = [u for u, _, _ in listing if not _is_hidden(relative(u))]
    rel = F.expr(f"substring(regexp_replace(path, '^[a-z]+:', ''), {len(prefix) + 1})")
    parts = []
    if visible:
        df = spark.read.format("binaryFile").load(visible)
        parts.append(df.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                               "length", "content"))
    if hidden:
        meta = spark.createDataFrame([(u, relative(u), m, n) for u, m, n in hidden],
                                     "uri string, path string, ms bigint, length bigint")
        parts.append(meta.select("path", F.timestamp_millis("ms").alias("modification_time"), "length",
                                 read_file_bytes(F.col("uri")).alias("content")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_name(path: Column) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def select_files(files: DataFrame, pattern: str, min_age: str | None = None, as_of=None,
                 path_pattern: str | None = None) -> DataFrame:
    """Files whose whole name matches ``pattern`` and, with ``min_age`` (an interval such as
    ``1 hour``) and ``as_of``, that were last modified at least that long before ``as_of``.

    ``path_pattern`` additionally matches the whole path."""
    out = files.where(file_name(F.col("path")).rlike(rf"\A(?:{pattern})\z"))
    if path_pattern:
        out = out.where(F.col("path").rlike(rf"\A(?:{path_pattern})\z"))
    if min_age is not None:
        cutoff = F.lit(as_of) - F.expr(f"INTERVAL {min_age}") if as_of is not None else \
            F.current_timestamp() - F.expr(f"INTERVAL {min_age}")
        out = out.where(F.col("modification_time") <= cutoff)
    return out


def file_text(files: DataFrame) -> Column:
    """File content as UTF-8 text, gzip-decompressed first for ``.gz`` paths."""
    raw = F.when(F.col("path").endswith(".gz"), gunzip(F.col("content"))).otherwise(F.col("content"))
    return raw.cast("string")


def file_lines(files: DataFrame, keep_time: bool = False) -> DataFrame:
    """``file, line, text``: one row per line (1-based), split at line feeds; a final line
    feed does not start an extra line. ``keep_time`` also keeps ``modification_time``."""
    extra = ["modification_time"] if keep_time else []
    return (files.select(F.col("path").alias("file"), *extra, F.posexplode(split_lines(file_text(files))))
            .select("file", (F.col("pos") + 1).cast("int").alias("line"), F.col("col").alias("text"), *extra))


# --- CSV -------------------------------------------------------------------------------

def _field_pattern(sep: str, quote: str) -> str:
    """One field per match, each led by its separator: a field quoted as a whole (a doubled
    quote is a quote) or else everything up to the next separator. A separator is put before
    the line, so no match is empty. Possessive runs keep long fields from filling the stack."""
    s, q = re.escape(sep), re.escape(quote)
    return f"{s}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}(?={s}|$)|[^{s}]*+)"


def csv_fields(line: Column, sep: str = ",", quote: str = '"') -> Column:
    """The raw fields of one separated line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep, quote)), 1)


def csv_value(raw: Column, quote: str = '"', null_value: str | None = None) -> Column:
    """A raw field as text: quotes removed and doubled quotes undone. An empty unquoted
    field, or one equal to ``null_value``, is NULL; a quoted field never is."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), re.escape(quote * 2), quote)
    empty = raw == "" if null_value is None else (raw == "") | (raw == null_value)
    quoted = raw.startswith(quote) & raw.endswith(quote) & (F.length(raw) > 1)
    return F.when(quoted, inner).when(empty, F.lit(None)).otherwise(raw)


def _csv_lines(files: DataFrame, skip_lines: int) -> DataFrame:
    """``file, modification_time`` and the lines after the first ``skip_lines``."""
    lines = split_lines(file_text(files))
    if skip_lines:
        lines = F.slice(lines, skip_lines + 1, 1 << 30)
    return files.select(F.col("path").alias("file"), "modification_time", lines.alias("_lines"))


def csv_records(files: DataFrame, columns: list[str], sep: str = ",", quote: str = '"',
                skip_lines: int = 0, null_value: str | None = None) -> DataFrame:
    """``file, line, modification_time`` and ``columns`` as text, bound by each file's header line.

    ``line`` counts data lines from 1 (header and skipped lines excluded). A line whose
    field count differs from its header's gives no record; ``csv_rejects`` lists those.
    A header name missing from ``columns`` is ignored; a column missing from the header
    is NULL.
    """
    lines = _csv_lines(files, skip_lines)
    lines = lines.select("file", "modification_time", csv_fields(F.get(F.col("_lines"), 0), sep, quote).alias("_header"),
                         F.posexplode(F.slice("_lines", 2, 1 << 30)))
    lines = lines.select("file", "modification_time", (F.col("pos") + 1).cast("int").alias("line"), "_header",
                         csv_fields(F.col("col"), sep, quote).alias("_fields"))
    bound = lines.where(F.size("_fields") == F.size("_header"))
    header = F.transform("_header", lambda h: csv_value(h, quote))
    return bound.select("file", "line", "modification_time", *[
        csv_value(F.get(F.col("_fields"), F.array_position(header, c).cast("int") - 1), quote, null_value).alias(c)
        for c in columns])


def csv_rejects(files: DataFrame, sep: str = ",", quote: str = '"', skip_lines: int = 0) -> DataFrame:
    """``file, line, text`` of data lines whose field count differs from the header's."""
    lines = _csv_lines(files, skip_lines)
    lines = lines.select("file", F.size(csv_fields(F.get(F.col("_lines"), 0), sep, quote)).alias("_n"),
                         F.posexplode(F.slice("_lines", 2, 1 << 30)))
    return (lines.where(F.size(csv_fields(F.col("col"), sep, quote)) != F.col("_n"))
            .select("file", (F.col("pos") + 1).cast("int").alias("line"), F.col("col").alias("text")))


# --- JSON Lines ---------------------------------------------------------------------------

def json_records(files: DataFrame, schema: T.StructType) -> DataFrame:
    """``file, line, modification_time`` and the schema's fields for each line that is one JSON object."""
    lines = file_lines(files, keep_time=True)
    return (lines.select("file", "line", "modification_time", parse_object(F.col("text"), schema).alias("_r"))
            .where(F.col("_r").isNotNull())
            .select("file", "line", "modification_time",
                    *[F.col("_r").getField(f.name).alias(f.name) for f in schema.fields]))


def json_rejects(files: DataFrame) -> DataFrame:
    """``file, line, text`` of the lines that aren't one JSON object."""
    lines = file_lines(files.where(F.length("content") > 0))
    any_field = T.StructType([T.StructField("_", T.StringType())])
    return lines.where(parse_object(F.col("text"), any_field).isNull())


# --- Typing -----------------------------------------------------------------------------

def to_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Numeric text or a decimal rounded half away from zero to ``scale``; NULL when not
    numeric or too wide for ``precision``."""
    # The cast itself rounds, once, half away from zero.
    return text.try_cast(T.DecimalType(precision, scale))


def to_login_time(text: Column, formats=LOGIN_FORMATS) -> Column:
    return parse_first_format(text, formats)


# --- W3C extended access logs --------------------------------------------------------------

def access_log_records(files: DataFrame) -> DataFrame:
    """``file, line`` and every value of each record line with its ``#Fields`` names.

    The most recent ``#Fields:`` directive above a record names its space-separated
    values; directive lines give no record. A record whose value count differs from
    its names gives no record.
    """
    lines = files.select(F.col("path").alias("file"), split_lines(file_text(files)).alias("_lines"))
    # Each line carries only its file's few directives, so memory grows with the lines.
    numbered = F.transform("_lines", lambda text, at: F.struct(at.alias("at"), text.alias("text")))
    lines = lines.withColumn("_directives", F.filter(numbered, lambda x: x["text"].startswith("#Fields:")))
    rows = lines.select("file", "_directives", F.posexplode("_lines").alias("pos", "text"))
    above = F.try_element_at(F.filter("_directives", lambda x: x["at"] <= F.col("pos")), F.lit(-1))
    rows = rows.where(~F.col("text").startswith("#")).select(
        "file", (F.col("pos") + 1).cast("int").alias("line"),
        F.split(F.trim(F.regexp_replace(above["text"], r"^#Fields:", "")), " +").alias("names"),
        F.split(F.col("text"), " ").alias("values"))
    return rows.where(F.col("names").isNotNull() & (F.size("names") == F.size("values")))


def log_field(name: str) -> Column:
    """The value of field ``name`` of an access-log record; NULL when absent or ``-``."""
    v = F.get(F.col("values"), F.array_position(F.col("names"), F.lit(name)).cast("int") - 1)
    return F.when(v != "-", v)


def ingest_access_logs(files: DataFrame) -> DataFrame:
    """Typed request rows from W3C extended logs, using each file's own field list."""
    recs = access_log_records(files)
    ts = F.try_to_timestamp(F.concat_ws(" ", log_field("date"), log_field("time")),
                            F.lit("yyyy-MM-dd HH:mm:ss"))
    return recs.select(
        "file", "line", ts.alias("ts"),
        log_field("c-ip").alias("c_ip"), log_field("cs-method").alias("method"),
        log_field("cs-uri-stem").alias("uri_stem"),
        log_field("sc-status").try_cast("int").alias("status"),
        log_field("sc-bytes").try_cast("bigint").alias("bytes"),
        log_field("time-taken").try_cast("double").alias("time_taken"),
        log_field("cs(User-Agent)").alias("user_agent"))


class MissingDataSource(RuntimeError):
    """A file format whose Spark data source is not on the classpath."""


def ingest_avro(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Rows of the Avro data files under ``folder``, with the files' own schema.

    Needs the ``avro`` data source (the spark-avro package) on the classpath.
    """
    reader = (spark.readStream if streaming else spark.read).format("avro").option("recursiveFileLookup", "true")
    try:
        if streaming:
            schema = spark.read.format("avro").option("recursiveFileLookup", "true").load(folder).schema
            return reader.schema(schema).load(folder)
        return reader.load(folder)
    except Exception as exc:
        if "avro" in str(exc).lower() and ("not found" in str(exc).lower() or "failed to find" in str(exc).lower()):
            raise MissingDataSource("the avro data source is not installed; add the spark-avro package") from exc
        raise


def _typed(text: Column, data_type: T.DataType) -> Column:
    return text if isinstance(data_type, T.StringType) else text.try_cast(data_type)


def ingest_csv(files: DataFrame, schema: T.StructType | list[str], sep: str = ",", quote: str = '"',
               skip_lines: int = 0, null_value: str | None = None) -> DataFrame:
    """Delimited files with a header line as ``file, line`` and the schema's columns, bound by
    header name and typed with ``try_cast`` (text that does not fit is NULL). A list of
    names gives all-text columns. ``sep``, ``quote``, ``skip_lines`` (lines before the
    header) and ``null_value`` (a sentinel meaning NULL) set the dialect; the text is UTF-8."""
    if isinstance(schema, list):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in schema])
    recs = csv_records(files, schema.fieldNames(), sep, quote, skip_lines, null_value)
    return recs.select("file", "line", *[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def ingest_json(files: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines files: with ``schema``, one typed row per line holding one JSON object;
    without, every line as text (``file, line, text``)."""
    if schema is None:
        return file_lines(files)
    return json_records(files, schema).drop("modification_time")


def ingest_lines(files: DataFrame) -> DataFrame:
    """Text files as one row per line (``file, line, text``)."""
    return file_lines(files)
