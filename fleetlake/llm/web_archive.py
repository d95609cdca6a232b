"""Web archives (WARC) with a two-level index of their captures.

Records are sorted by a key with the host name reversed, so that pages of a site stand together, and
written as one gzip member each. The index has the same order: its lines (key, page, offset, length) are packed
into compressed blocks, and a sparse directory keeps only the first key of each block. A capture is found by
a binary search in the directory, another one in its block, and one range read from the archive.

A payload that repeats is stored once; the other captures are revisit records that name it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.tables import ready, small, written
from fleetlake.session import new_work_dir

#: Captures in a block of the index, and the smallest payload that a revisit may stand for.
BLOCK_LINES, MIN_PAYLOAD = 1_000, 100

_INDEX = "_archive string, _first string, _block binary"
_READ = ("_id bigint, _url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
         "_payload binary")


def sort_key(url: Column) -> Column:
    """``http://www.a.org/b?c`` as ``org,a,www)/b?c``; a null address gives an empty one."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/@?#]*@)?|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/:?]*", 0))
    rest = F.regexp_replace(F.regexp_replace(bare, r"^[^/:?]*", ""), r"\s", "%20")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _files(path: str):
    """Arrow's file system for a path as Spark writes it, and the path in it."""
    from pyarrow import fs

    path = path.replace("s3a://", "s3://", 1)
    if path.startswith("file:") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return fs.FileSystem.from_uri(path)


def _record(page: int, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit with the same headers and no payload."""
    payload = (html or "").encode()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    body = http + payload if refers_to is None else http
    heads = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": "1970-01-01T00:00:00Z",
        # Line ends in an address would end the header.
        "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    if refers_to is not None:
        heads |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    text = "".join(f"{k}: {v}\r\n" for k, v in heads.items())
    return b"WARC/1.1\r\n" + text.encode() + b"\r\n" + body + b"\r\n\r\n"


def _archived(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's records to an archive of its own; return the blocks of its index. A task that runs
    again writes another file, and the index names only the one that finished."""
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
    files, at = _files(path)
    out, offset, lines = None, 0, []

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([lines[0][0]]),
             pa.array([zlib.compress("\n".join(f"{k} {n} {o} {z}" for k, n, o, z in lines).encode())], pa.binary())],
            names=["_archive", "_first", "_block"])

    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                out = files.open_output_stream(at, compression=None)  # members are compressed already
            member = gzip.compress(_record(row["_id"], row["_url"], row["_html"], row["_digest"], row["_refers"]), 3, mtime=0)
            out.write(member)
            lines.append((row["_key"], row["_id"], offset, len(member)))
            offset += len(member)
            if len(lines) == BLOCK_LINES:
                yield block()
                lines = []
    if out is not None:
        out.close()
    if lines:
        yield block()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Write a record for each page under ``folder``, an existing shared one; return the index, a row
    per block (``_archive, _first, _block``).

    Of pages with equal payloads of at least ``MIN_PAYLOAD`` bytes the one with the smallest id is stored.
    Null pages have an empty payload. Ids are integers and unique; a row without one can't be asked for and
    isn't written. Other columns are ignored.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.where(F.col(id_column).isNotNull()).select(
                        F.col(id_column).cast("bigint").alias("_id"), F.col(url_column).alias("_url"), html.alias("_html"),
                        F.sha2(html, 256).alias("_digest"), sort_key(F.col(url_column)).alias("_key"))
    payloads = written(rows.where(F.octet_length("_html") >= MIN_PAYLOAD).select("_id", "_digest"), "payloads")
    first = payloads.groupBy("_digest").agg(F.min("_id").alias("_refers"), F.count("*").alias("_n")).where("_n > 1")
    again = written(payloads.join(first, "_digest").where("_id != _refers").select("_id", "_refers"), "revisits")
    return written(rows.join(small(again), "_id", "left").repartitionByRange("_key", "_id").sortWithinPartitions("_key", "_id")
                   .mapInArrow(partial(_archived, folder=folder), _INDEX), "capture-index")


def _parsed(member: bytes) -> dict:
    """The fields of a record, and its payload (None for a revisit)."""
    head, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    heads = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    body = body[:int(heads["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: int(heads[name].strip("<>").rpartition(":")[2]) if name in heads else None
    full = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = heads["WARC-Payload-Digest"].partition(":")[2], heads["WARC-Type"]
    if kind == "response" and (len(payload) != full or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {heads['WARC-Record-ID']} is damaged")
    return {"_id": number("WARC-Record-ID"), "_url": heads.get("WARC-Target-URI", ""), "payload_bytes": full,
            "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To"),
            "_payload": payload if kind == "response" else None}


def _look_up(wanted: pa.Table, blocks: pa.Table, payloads: bool) -> pa.Table:
    """The records of an archive asked for: directory, block, range read."""
    rows = []
    if len(wanted) and len(blocks):
        blocks = blocks.sort_by("_first")
        directory = blocks["_first"].to_pylist()
        files, at = _files(blocks["_archive"][0].as_py())
        current, lines = -1, []
        with files.open_input_file(at) as archive:
            for key, page in sorted(zip(wanted["_key"].to_pylist(), wanted["_id"].to_pylist())):
                # Many captures may share a key, over several blocks: start where it can first stand.
                for k in range(max(0, bisect_left(directory, key) - 1), bisect_right(directory, key)):
                    if k != current:
                        packed = zlib.decompress(blocks["_block"][k].as_py()).decode().split("\n")
                        lines = [(a, int(b), int(c), int(d)) for a, b, c, d in (x.rsplit(" ", 3) for x in packed)]
                        current = k
                    place = bisect_right(lines, (key, page, -1, -1))
                    if place < len(lines) and lines[place][:2] == (key, page):
                        record = _parsed(archive.read_at(lines[place][3], lines[place][2]))
                        rows.append(record if payloads else record | {"_payload": None})
                        break
    schema = pa.schema([("_id", pa.int64()), ("_url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("_payload", pa.binary())])
    return pa.Table.from_pylist(rows, schema)


def read_captures(wanted: DataFrame, index: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the captures asked for (``_key, _id``), through the index.

    Archives cover ranges of the keys, so the first key of each one (a row per written file) tells
    which archive a capture is in.
    """
    starts = index.groupBy("_archive").agg(F.min("_first").alias("_from")).orderBy("_from").collect()
    firsts, names = [r["_from"] for r in starts], [r["_archive"] for r in starts]

    @F.pandas_udf("array<string>")
    def archives(keys: pd.Series) -> pd.Series:
        # A key may go on from the end of one archive into the next.
        return keys.map(lambda k: names[max(0, bisect_left(firsts, k) - 1):bisect_right(firsts, k)])

    asked = wanted.select("_key", "_id", F.explode(archives("_key")).alias("_archive"))
    return asked.groupBy("_archive").cogroup(index.groupBy("_archive")).applyInArrow(
        lambda a, b: _look_up(a, b, payloads), _READ)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared work folder."""
    ready(spark)
    folder = new_work_dir(spark, "archives")
    files, at = _files(folder)
    files.create_dir(at, recursive=True)
    return folder
