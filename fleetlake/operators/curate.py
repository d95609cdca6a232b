"""Curation: repair what the raw schema loses and validate every message against rules.

The raw lake keeps what the fixed raw schemas read, quirks included (the model year
sent as ``Year`` is lost, traffic snapshots are dropped, locations are JSON text,
temperature is text). Curation starts again from the messages, parses them with the
*wire* schema producers really send, repairs those quirks and checks each row against
its feed's rules. Every message ends up either curated or quarantined with the sorted
list of reasons it failed, never both and never neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import Feed, Rule
from fleetlake.functions.geo import location_part
from fleetlake.functions.json_codec import parse_object

ENVELOPE_ID = ("topic", "partition", "offset")


def _field_names(wire: T.StructType) -> list[str]:
    """Column names for the wire fields; a name that differs from an earlier one only in
    case gets a suffix, so ``year`` and ``Year`` stay two columns."""
    seen: set[str] = set()
    names = []
    for i, f in enumerate(wire.fields):
        name = f.name if f.name.lower() not in seen else f"{f.name}__{i}"
        seen.add(f.name.lower())
        names.append(name)
    return names


def combined_wire(feeds: tuple[Feed, ...]) -> T.StructType:
    """The union of the feeds' wire fields (by name, first appearance order)."""
    fields: dict[str, T.StructField] = {}
    for f in feeds:
        for field in f.wire.fields:
            known = fields.get(field.name)
            if known is not None and known.dataType != field.dataType:
                raise ValueError(f"wire field {field.name!r} has two types")
            fields.setdefault(field.name, field)
    return T.StructType(list(fields.values()))


def parse_wire(messages: DataFrame, wire: T.StructType, zone: str = "UTC") -> DataFrame:
    """Envelope ids and value, plus the wire fields as columns and ``parsed`` (False when
    the value is not one JSON object). Times are local times in ``zone`` and must be text."""
    names = _field_names(wire)
    renamed = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, wire.fields)])
    data = parse_object(F.col("value").cast("string"), wire, zone).cast(renamed)
    return (messages.select(*ENVELOPE_ID, "value", data.alias("_w"))
            .select(*ENVELOPE_ID, "value", F.col("_w").isNotNull().alias("parsed"),
                    *[F.col("_w").getField(n).alias(n) for n in names]))


def _rule_ok(rule: Rule) -> Column:
    c = F.col(rule.field)
    if rule.trim:
        c = F.trim(c)
    if rule.kind == "present":
        ok = c.isNotNull()
    elif rule.kind == "range":
        ok = c.between(rule.low, rule.high)
    elif rule.kind == "one_of":
        ok = c.isin(list(rule.values))
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    return F.coalesce(ok, F.lit(False))


def reasons(feed: Feed) -> Column:
    """Sorted codes of every rule the row fails; ``unparseable`` alone for a non-object."""
    checks = [
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(F.col("deviceId").isNull(), F.lit("missing_device")),
        F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp")),
    ]
    if feed.has_location:
        checks.append(F.when(F.col("latitude").isNull(), F.lit("bad_location")))
    checks += [F.when(~_rule_ok(r), F.lit(f"bad_{r.field}")) for r in feed.rules]
    return F.when(~F.col("parsed"), F.array(F.lit("unparseable"))).otherwise(
        F.array_sort(F.array_compact(F.array(*checks))))


def _by_topic(feeds: tuple[Feed, ...], per_feed, otherwise=None) -> Column:
    """A column choosing the feed's expression by topic."""
    if len(feeds) == 1:
        return per_feed(feeds[0])
    expr = None
    for f in feeds:
        cond = F.col("topic") == f.topic
        expr = F.when(cond, per_feed(f)) if expr is None else expr.when(cond, per_feed(f))
    return expr.otherwise(otherwise) if otherwise is not None else expr


def parsed_once(rows: DataFrame) -> DataFrame:
    """The same rows, behind a step that no filter crosses.

    Spark moves a filter on a computed column below the projection that computes it, and writes the expression out once per use; a
    parser would then run many times for each message. Filters stop at a generator's output.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def validate_all(messages: DataFrame, feeds: tuple[Feed, ...], zone: str = "UTC") -> DataFrame:
    """Every message of the given feeds, parsed once, with curated columns, ``reasons`` and
    ``accepted``.

    All feeds are parsed in one pass with the union of their wire schemas (a field
    absent from a feed's messages is simply NULL), and each row's rules are chosen by
    its topic. Kept columns: envelope ids, the union of the feeds' curated columns, the
    original ``value`` bytes (only for rejected rows), ``reasons`` and ``accepted``.
    """
    wire = combined_wire(feeds)
    names = _field_names(wire)
    rows = messages
    if len(feeds) > 1:
        rows = rows.where(F.col("topic").isin([f.topic for f in feeds]))
    staged = parse_wire(rows, wire, zone)
    if "location" in names:
        staged = staged.withColumns({"latitude": location_part(F.col("location"), 0),
                                     "longitude": location_part(F.col("location"), 1)})
    staged = staged.withColumn("reasons", _by_topic(feeds, reasons))
    legacy = next((n for n in names if n.startswith("Year__")), None)
    if legacy and "year" in names:
        staged = staged.withColumn("year", F.coalesce(F.col("year"), F.col(legacy)))
    if "type" in names and any(f.short == "emergency" for f in feeds):
        staged = staged.withColumn("type", _by_topic(
            feeds, lambda f: F.nullif(F.trim(F.col("type")), F.lit("None")) if f.short == "emergency"
            else F.col("type")))
    columns: list[str] = []
    for f in feeds:
        columns += [c for c in f.curated if c not in columns]
    accepted = F.size("reasons") == 0
    return parsed_once(staged.select(
        *ENVELOPE_ID, *columns,
        F.when(~accepted, F.col("value")).alias("value"),
        "reasons", accepted.alias("accepted")))


def validate_feed(messages: DataFrame, feed: Feed, zone: str = "UTC") -> DataFrame:
    """``validate_all`` for the messages of a single feed (batch or stream)."""
    return validate_all(messages, (feed,), zone)


def curated_rows(validated: DataFrame, feed: Feed, with_envelope: bool = False) -> DataFrame:
    """Accepted rows with the feed's curated columns."""
    cols = (list(ENVELOPE_ID) if with_envelope else []) + list(feed.curated)
    return validated.where(F.col("accepted").cast("boolean")).select(*cols)


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Rejected rows: ``topic, partition, offset, value, reasons``."""
    return validated.where(~F.col("accepted").cast("boolean")).select(*ENVELOPE_ID, "value", "reasons")


def validation_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected messages per (topic, reason); a row with several reasons counts under each."""
    return (quarantine.select("topic", F.explode("reasons").alias("reason"))
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages")))


def curate_feed(messages: DataFrame, feed: Feed, zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Curated rows and quarantined rows of one feed's messages (batch or stream)."""
    v = validate_feed(messages, feed, zone)
    return curated_rows(v, feed), quarantined_rows(v)


def halt_on_rejects(validated: DataFrame) -> DataFrame:
    """The validated rows, failing the job at the first rejected row (a stricter policy
    than quarantining); the error names the message and its reasons."""
    err = F.raise_error(F.format_string("rejected message %s/%s/%s: %s", F.col("topic"),
                                        F.col("partition").cast("string"), F.col("offset").cast("string"),
                                        F.array_join("reasons", ",")))
    return validated.withColumn("accepted", F.when(F.col("accepted").cast("boolean"), F.lit(True)).otherwise(err.cast("boolean")))
