"""CSV files in a sender's own dialect, with quoted line breaks.

Takes landed files (see ``files``). Records and fields are found by patterns whose runs never give back
what they took, so long fields cost neither stack nor repeated passes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """``skip_lines`` lines stand above the header. Inside quotes, ``escape`` before a quote or another
    ``escape`` stands for that character; with the quote itself as ``escape``, quotes are doubled."""

    charset: str = "UTF-8"
    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    skip_lines: int = 0

    def quoted(self) -> str:
        q, e = re.escape(self.quote), re.escape(self.escape)
        plain = f"[^{q}{e}]*+"
        return f"{q}{plain}(?:{e}{q if e == q else '.'}{plain})*+{q}"

    def field(self) -> str:
        s = re.escape(self.sep)
        return rf"(?:{self.quoted()}(?=[{s}\n]|\z)|[^{s}\n]*+)"


def _records(files: DataFrame, dialect: Dialect) -> DataFrame:
    """``file, record`` (from 1, after the header), its ``text`` and raw fields, and the header's."""
    text = F.decode("content", dialect.charset)
    body = F.regexp_extract(text, rf"(?s)\A(?:[^\n]*+\n){{{dialect.skip_lines}}}(.*?)\n?\z", 1)
    sep = re.escape(dialect.sep)
    record = rf"(?s)\n({dialect.field()}(?:{sep}{dialect.field()})*+)"

    def fields(of: Column) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(dialect.sep), of), F.lit(f"(?s){sep}({dialect.field()})"), 1)

    found = files.select(F.col("path").alias("file"),
                         F.regexp_extract_all(F.concat(F.lit("\n"), body), F.lit(record), 1).alias("_all"))
    return (found.select("file", fields(F.get("_all", 0)).alias("_header"),
                         F.posexplode(F.slice("_all", 2, 1 << 30)).alias("_at", "text"))
            .select("file", (F.col("_at") + 1).alias("record"), "text", "_header", fields(F.col("text")).alias("_fields")))


def _value(raw: Column, dialect: Dialect) -> Column:
    """A field's text: an empty one is NULL, a quoted empty one isn't."""
    q, e = re.escape(dialect.quote), re.escape(dialect.escape)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), f"{e}({q}|{e})", "$1")
    return F.when(raw.rlike(rf"(?s)\A{dialect.quoted()}\z"), inner).when(raw != "", raw)


def dialect_records(files: DataFrame, columns: list[str], dialect: Dialect) -> DataFrame:
    """``file, record`` and ``columns`` as text, bound by header name; a column that the header lacks is NULL.

    A record with another number of fields than the header gives no row; see ``dialect_rejects``.
    """
    header = F.transform("_header", lambda h: _value(h, dialect))
    return _records(files, dialect).where(F.size("_fields") == F.size("_header")).select("file", "record", *[
        _value(F.get("_fields", F.array_position(header, c).cast("int") - 1), dialect).alias(c) for c in columns])


def dialect_rejects(files: DataFrame, dialect: Dialect) -> DataFrame:
    """``file, record, text`` of the records with another number of fields than the header."""
    return _records(files, dialect).where(F.size("_fields") != F.size("_header")).select("file", "record", "text")
