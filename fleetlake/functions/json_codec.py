"""JSON codec for feed messages: bytes to text, text to typed rows, rows to JSON.

Parsing is strict about the envelope and lenient inside it. A message value counts
as a record only when it is valid UTF-8 holding exactly one JSON object; anything
else (empty, null, truncated, an array, trailing text, two objects) yields a row of
nulls. Inside an object, names match case-sensitively, unknown names are dropped,
and a field whose JSON type does not fit its column becomes null on its own.

Strictness costs one parse: the text is read as the only element of an array, with a mark
behind it. Text that closes the array early never gets the reader to the mark.

A time must be JSON text. Spark's reader would take a number for seconds since the epoch, so
time fields are read as text first.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options: strict JSON (no single quotes, NaN or Infinity); times in UTC unless a zone is given.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_value(df: DataFrame, column: str = "value", into: str = "value") -> DataFrame:
    """Keep the message value as text (the raw bytes reinterpreted as UTF-8)."""
    return df.select(F.col(column).cast("string").alias(into))


def is_one_object(text: Column) -> Column:
    """True when ``text`` is valid UTF-8 and ends like a JSON object (cheap pre-check).

    The pattern searches the whole text, so it only sees texts that have something behind their last brace.
    """
    return F.coalesce(F.is_valid_utf8(text) & (text.endswith("}") | text.rlike(r"\}\s*$")), F.lit(False))


# A full local time, as nearly all messages write it.
LOCAL_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def _text_time(text: Column, zone: str) -> Column:
    """The time that ``text`` names, local to ``zone`` unless it names its own; numbers give NULL.

    Full local times are cast; other layouts go through the JSON reader's own time parsing.
    """
    doc = F.to_json(F.struct(text.alias("t")))
    other = F.from_json(doc, "t timestamp", {"timeZone": zone}).getField("t")
    return (F.when(text.rlike(LOCAL_TIME), F.concat(text, F.lit(zone)).try_cast("timestamp"))
            .when(text.rlike(r"\A\s*\d{4,}-"), other))


def parse_object(text: Column, struct: T.StructType, zone: str = "UTC") -> Column:
    """Parse ``text`` as exactly one JSON object into ``struct``; NULL when it is not one."""
    options = dict(STRICT_JSON, timeZone=zone)
    times = [f.name for f in struct.fields if isinstance(f.dataType, T.TimestampType)]
    read_as = T.StructType([T.StructField(f.name, T.StringType() if f.name in times else f.dataType)
                            for f in struct.fields])
    holder = T.StructType([T.StructField("_v", T.ArrayType(read_as)), T.StructField("_end", T.IntegerType())])
    wrapped = F.from_json(F.concat(F.lit('{"_v":['), text, F.lit('],"_end":1}')), holder, options)
    ok = is_one_object(text) & (F.size(wrapped["_v"]) == 1) & (wrapped["_end"] == 1)
    row = F.get(wrapped["_v"], 0)
    for name in times:
        row = row.withField(f"`{name}`", _text_time(F.get(wrapped["_v"], 0).getField(name), zone))
    return F.when(ok, row)


def parse_feed(df: DataFrame, schema: T.StructType, column: str = "value",
               zone: str = "UTC", alias: str = "data") -> DataFrame:
    """Parse the text column with a fixed all-nullable schema into one struct column."""
    return df.select(parse_object(F.col(column), schema, zone).alias(alias))


def flatten_record(df: DataFrame, column: str = "data", schema: T.StructType | None = None) -> DataFrame:
    """Expand a struct column into top-level columns.

    A NULL struct (a message that was not a JSON object) gives a row of nulls.
    """
    if schema is None:
        return df.select(f"{column}.*")
    return df.select([F.col(column).getField(f.name).alias(f.name) for f in schema.fields])


def read_raw_records(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Messages (envelope rows) to raw feed rows: decode, parse, flatten."""
    return flatten_record(parse_feed(decode_value(messages), schema), schema=schema)


# Times are written as ISO-8601 local text with microseconds and no zone.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_json(df: DataFrame, columns: list[str] | None = None, as_bytes: bool = True,
                into: str = "value") -> Column:
    """One JSON document per row holding the non-null columns under their names.

    Returns a column: UTF-8 bytes when ``as_bytes`` else text. Times keep microseconds
    and carry no zone; numbers stay numbers.
    """
    cols = columns or df.columns
    doc = F.to_json(F.struct(*[F.col(c) for c in cols]),
                    {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "true", "timeZone": "UTC"})
    return (F.encode(doc, "UTF-8") if as_bytes else doc).alias(into)


# How consumers without a schema registry name the types of fields; times travel as text.
_TYPE_NAMES = {"string": "string", "timestamp": "string", "double": "double", "float": "float", "int": "int32", "bigint": "int64",
               "boolean": "boolean"}


def encode_json_with_schema(df: DataFrame, into: str = "value") -> Column:
    """One JSON document per row that carries its own schema: ``{"schema": ..., "payload": ...}`` as UTF-8 bytes.

    The schema names every column, in order, with its type; the payload holds every column, nulls included.
    """
    fields = [{"field": f.name, "type": _TYPE_NAMES[f.dataType.simpleString()], "optional": True} for f in df.schema.fields]
    head = json.dumps({"type": "struct", "optional": False, "fields": fields}, ensure_ascii=False)
    payload = F.to_json(F.struct(*(F.col(f"`{c}`") for c in df.columns)),
                        {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "false", "timeZone": "UTC"})
    return F.encode(F.concat(F.lit(f'{{"schema":{head},"payload":'), payload, F.lit("}")), "UTF-8").alias(into)


def variant_object(text: Column) -> Column:
    """``text`` as a VARIANT when it is valid UTF-8 holding exactly one JSON object; else NULL.

    Every field is kept, whatever its name and type, and the last one counts where a name is repeated (with the session
    setting ``spark.sql.variant.allowDuplicateKeys``). The reader stops after the first complete value, so the text is
    read inside an array and followed by its own hash: only a reader that passed nothing but this object finds the hash there.
    """
    mark = F.xxhash64(text)
    holder = F.try_parse_json(F.concat(F.lit("[["), text, F.lit("],"), mark.cast("string"), F.lit("]")))
    whole = (is_one_object(text) & F.try_variant_get(holder, "$[1]", "bigint").eqNullSafe(mark)
             & F.try_variant_get(holder, "$[0][1]", "variant").isNull())
    return F.when(whole, F.try_variant_get(holder, "$[0][0]", "variant"))


def variant_fields(payload: Column) -> Column:
    """The top-level fields of a VARIANT object as ``array<struct<name, type>>``, sorted by name; types are those of JSON."""
    def kind(value: Column) -> Column:
        name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (F.when(name.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(name))
                .when(name == "VOID", "null").otherwise("number"))

    entries = F.map_entries(payload.cast("map<string, variant>"))
    return F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].alias("name"), kind(e["value"]).alias("type"))))
