"""A quality classifier that learns from labelled documents and from where documents come from.

The evidence of a document is a logistic regression over its words (the largest and the summed
log-odds of those that mark rejected documents) and its form: symbols, capitals, digits, repetition and
length. Its site and the section within the site add theirs: the mean evidence of all their documents,
shrunk by empirical Bayes. A site's mean is drawn towards that of the corpus, a section's towards its
site's, the more so the fewer documents it has and the less sites differ. Bayes' rule then moves a
document's odds by those of its section.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ready, with_unidentified, written

#: Labelled documents that the model is fitted on at most, and the words it keeps.
TRAINING_DOCS, LEXICON = 20_000, 20_000
#: Rejected documents that must hold a word before it counts.
MIN_DOCS = 8

_WORDS = tb.byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))
_SYMBOL = np.array([32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"-()" for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each labelled text, as hashes."""
    for batch in batches:
        data, offsets = tb.utf8(batch.column(1))
        bad = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in tb.groups(offsets):
            words, counts = tb.shingles(*tb.word_hashes(data, offsets[a:b + 1], _WORDS), 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(bad[a:b], counts)), pa.array(words.view(np.int64))],
                                             names=["_bad", "_word"])


def features(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """A row of numbers for each text, given the words that count (ascending) and their log-odds."""
    hashes, counts = tb.word_hashes(data, offsets, _WORDS)
    distinct, different = tb.shingles(hashes, counts, 1)
    weight = np.zeros(len(distinct))
    if len(words):
        at = np.minimum(np.searchsorted(words, distinct), len(words) - 1)
        weight = np.where(words[at] == distinct, odds[at], 0.0)
    ends = np.append(0, np.cumsum(different))
    total = np.append(0.0, np.cumsum(weight))
    has = different > 0
    most = np.zeros(len(counts))
    most[has] = np.maximum.reduceat(weight, ends[:-1][has]) if has.any() else 0
    span = data[offsets[0]:offsets[-1]]

    def share(kind: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(kind[span]))
        return (sums[offsets[1:] - offsets[0]] - sums[offsets[:-1] - offsets[0]]) / np.maximum(of, 1)

    n = np.diff(offsets)
    letters = share(_LETTER, np.ones(len(n)))
    repeated = 1 - different / np.maximum(counts, 1)
    return np.column_stack([
        np.maximum(most, 0), np.minimum(total[ends[1:]] - total[ends[:-1]], 20) / 10,
        np.minimum(share(_SYMBOL, counts), 1), share(_CAPITAL, letters), share(_DIGIT, n),
        # Long texts repeat words anyway.
        np.maximum(repeated - 0.08 * np.log1p(counts), 0), np.log1p(counts) / 10, counts == 0])


@dataclass
class Model:
    """The words that count, their log-odds, and the regression over the features."""

    words: np.ndarray
    odds: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds that each text is one to reject."""
        return np.clip((rows - self.mean) / self.scale @ self.weights[1:] + self.weights[0], -12, 12)


def regression(rows: np.ndarray, bad: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the constant first) of a logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(rows)), rows])
    w = np.zeros(x.shape[1])
    keep = penalty * np.diag(np.append(1e-3, np.ones(rows.shape[1])))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T * (p * (1 - p)) @ x + keep, x.T @ (bad - p) - keep @ w)
    return w


def fitted(labelled: DataFrame) -> Model:
    """The model for ``_bad`` (0 or 1) and ``_text``; rows beyond ``TRAINING_DOCS`` are sampled."""
    labelled = labelled.select(F.col("_bad").cast("bigint"), F.coalesce("_text", F.lit("")).alias("_text"))
    counts = labelled.mapInArrow(_words, "_bad bigint, _word bigint").groupBy("_word").agg(
        F.sum("_bad").alias("bad"), F.sum(1 - F.col("_bad")).alias("good"))
    bad, good = (max(1, x or 0) for x in labelled.agg(F.sum("_bad"), F.sum(1 - F.col("_bad"))).first())
    odds = F.log((F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1)))
    # Only words that mark rejected documents clearly; chance makes some rare ones lean either way.
    top = (counts.where(f"bad >= {MIN_DOCS}").withColumn("odds", odds).where("odds > 1.5")
           .orderBy(F.desc(F.col("bad") * F.col("odds")), "_word").limit(LEXICON).select("_word", "odds").collect())
    words = np.array([r[0] for r in top], np.int64).view(np.uint64)
    order = np.argsort(words)
    words, odds = words[order], np.array([r[1] for r in top], float)[order]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.utf8(batch.column(1))
            for a, b in tb.groups(offsets):
                values = features(data, offsets[a:b + 1], words, odds)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], tb.lists(values.ravel(), np.full(*values.shape))],
                                                 names=["_bad", "_row"])

    learned = labelled.mapInArrow(rows, "_bad bigint, _row array<double>").collect()
    width = features(np.zeros(0, np.uint8), np.zeros(1, np.int64), words, odds).shape[1]
    x = np.array([r["_row"] for r in learned], float).reshape(len(learned), width)
    y = np.array([r["_bad"] for r in learned], float)
    if not len(x) or y.min() == y.max():
        # Nothing to tell apart: every text gets the same evidence.
        base = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5 + (not len(y))))
        return Model(words, odds, np.zeros(width), np.ones(width), np.append(base, np.zeros(width)))
    mean, scale = x.mean(0), x.std(0) + 1e-6
    return Model(words, odds, mean, scale, regression((x - mean) / scale, y))


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    known: Model = model.value
    for batch in batches:
        data, offsets = tb.utf8(batch.column(3))
        parts = [known.evidence(features(data, offsets[a:b + 1], known.words, known.odds)) for a, b in tb.groups(offsets)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate([np.zeros(0), *parts]))],
                                         names=["_id", "_site", "_section", "_evidence"])


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Each group's mean, drawn towards ``prior``: how far depends on its size and on how much groups
    differ beyond what chance within them explains (method of moments)."""
    spread = groups.withColumn("_prior", prior).agg(
        (F.sum("_ss") / F.greatest(F.sum("_n") - F.count("*"), F.lit(1))).alias("_within"),
        F.sum(F.col("_n") * F.pow(F.col("_p") - F.col("_prior"), 2)).alias("_between"),
        F.count("*").alias("_groups"), F.sum("_n").alias("_all"))
    between = F.greatest((F.col("_between") - (F.col("_groups") - 1) * F.col("_within")) / F.col("_all"), F.lit(1e-6))
    weight = spread.select(F.coalesce(F.greatest("_within", F.lit(1e-4)) / between, F.lit(1.0))).first()[0]
    return groups.withColumn("_mean", (F.col("_n") * F.col("_p") + weight * prior) / (F.col("_n") + weight))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_column: str = "doc_id",
                   text_column: str = "text", site_column: str = "source", section_column: str = "lang") -> DataFrame:
    """``<id>, reject_probability, section_rate, kept`` for every document.

    ``labels`` has the id and ``quality`` and ``toxic`` as 0 or 1 for some documents; those of quality 0
    or toxic 1 are examples to reject, and a null counts as no objection. A document goes if its
    probability is above ``threshold``. ``section_rate`` is the shrunk mean of its section. Null
    texts count as empty, null sites and sections as ones of their own. Without labels nothing goes.
    Repeated rows are scored each, and a row without an
    id gives nulls. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    marked = labels.groupBy(F.col(id_column).alias("_id")).agg(F.max(F.expr(
        "case when quality = 0 or toxic = 1 then 1 else 0 end")).alias("_bad"))
    chosen = written(marked.orderBy(F.xxhash64(F.lit(9), "_id")).limit(TRAINING_DOCS), "chosen-labels")
    # At most TRAINING_DOCS short rows.
    examples = written(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
                       .join(F.broadcast(chosen), "_id").select("_bad", "_text"), "labelled-texts")
    model = spark.sparkContext.broadcast(fitted(examples))
    sites = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (site_column, section_column)]
    scored = docs.where(F.col(id_column).isNotNull()).select(
                         F.col(id_column).cast("bigint").alias("_id"), sites[0].alias("_site"), sites[1].alias("_section"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    scored = written(scored.mapInArrow(partial(_scored, model=model),
                                       "_id bigint, _site string, _section string, _evidence double"), "evidence")
    p = 1 / (1 + F.exp(-F.col("_evidence")))
    sections = written(scored.groupBy("_site", "_section").agg(
        F.count("*").alias("_n"), F.avg(p).alias("_p"), (F.var_pop(p) * F.count("*")).alias("_ss")), "sections")
    overall = sections.agg(F.sum(F.col("_n") * F.col("_p")) / F.sum("_n")).first()[0]
    overall = min(max(overall or 0.5, 1e-4), 1 - 1e-4)
    by_site = sections.groupBy("_site").agg(
        F.sum("_n").alias("_m"), (F.sum(F.col("_n") * F.col("_p")) / F.sum("_n")).alias("_q"),
        F.sum(F.col("_ss") + F.col("_n") * F.pow("_p", F.lit(2))).alias("_t"))
    by_site = by_site.select("_site", F.col("_m").alias("_n"), F.col("_q").alias("_p"),
                             (F.col("_t") - F.col("_m") * F.pow("_q", F.lit(2))).alias("_ss"))
    site_means = _shrunk(by_site, F.lit(overall)).select("_site", F.col("_mean").alias("_site_mean"))
    rates = _shrunk(sections.join(site_means, "_site"), F.col("_site_mean")).select(
        "_site", "_section", F.greatest(F.least("_mean", F.lit(1 - 1e-4)), F.lit(1e-4)).alias("_rate"))
    odds = F.col("_evidence") + _logit(F.col("_rate")) - float(np.log(overall / (1 - overall)))
    rows = (scored.join(rates, ["_site", "_section"])
            .select(F.col("_id").alias(id_column), (1 / (1 + F.exp(-odds))).alias("reject_probability"),
                    F.col("_rate").alias("section_rate"))
            .withColumn("kept", F.col("reject_probability") <= threshold))
    return with_unidentified(rows, docs, id_column)
