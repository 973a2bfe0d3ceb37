"""Choosing the documents most like a target by importance resampling.

Two generative models of hashed words and word pairs are counted, one over target texts and
one over the whole corpus. A document's log weight is the sum of its features' log ratios, that is
the log of how much likelier the target model makes the text. Adding Gumbel noise to the log
weights and taking the largest draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from omniscore.llm.hashing import shingle_hashes, text_slices, word_hashes
from omniscore.llm.tables import read_table, written

BUCKETS = 1 << 16
TARGET_DOCUMENTS = 50_000  # the target model is counted over this many of the target's documents at most
PRIOR = 1000.0  # features of the raw corpus added to the target's, so that a small target is no worse off
_U = np.uint64


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of each row of a slice, and the rows."""
    words, own = word_hashes(data, bounds)
    pairs, own_pairs = shingle_hashes(words, own, 2)
    rows = [np.repeat(np.arange(len(b) - 1), np.diff(b)) for b in (own, own_pairs)]
    return (np.concatenate([words, pairs]) % _U(BUCKETS)).astype(np.int64), np.concatenate(rows)


def feature_ratio(docs: DataFrame, targets: DataFrame, most: int = TARGET_DOCUMENTS) -> np.ndarray:
    """Log ratio of each bucket's frequency in the texts of ``targets`` (their ``doc_id``) and in all.

    Of more than ``most`` targets, those with the smallest hashes of their ids are used, so the ids can be
    broadcast and no text is shuffled. The corpus model counts every text. Counts are added up in the
    tasks; the driver receives two numbers per bucket. A bucket that the corpus never fills has a ratio of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            wanted = np.array(batch.column("wanted").to_pylist(), bool)
            for first, last, data, bounds in text_slices(batch.column("text")):
                buckets, rows = _features(data, bounds)
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[wanted[first:last][rows]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, totals)], ["b", "n_all", "n_target"])

    ids = targets.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("wanted", F.lit(True))), "doc_id", "left")
    marked = marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counts = marked.mapInArrow(count, "b long, n_all long, n_target long").groupBy("b").sum("n_all", "n_target").toPandas()
    counts = counts[counts["sum(n_all)"] > 0]
    n_all, n_target = (counts[c].to_numpy(float) for c in ("sum(n_all)", "sum(n_target)"))
    usual = n_all / n_all.sum()
    ratio = np.zeros(BUCKETS)
    ratio[counts["b"]] = np.log((n_target + PRIOR * usual) / (n_target.sum() + PRIOR) / usual)
    return ratio


def importance(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight``; 0 for a text without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_slices(batch.column("text")):
                buckets, rows = _features(data, bounds)
                sums = np.bincount(rows, weights=ratio[buckets], minlength=last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(sums)], ["doc_id", "log_weight"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, log_weight double")


def mark_largest(table: DataFrame, column: str, k: int, together: int = 100_000) -> DataFrame:
    """``table`` with ``kept``: true for the ``k`` rows largest in ``column``, ties by ``doc_id``.

    The value of the k-th row is closed in by counting rows in equal ranges; only the last
    range, of ``together`` rows or of one value, is ranked.
    """
    low, high = table.agg(F.min(column), F.max(column)).first()
    above, inside, value = 0, table.count(), F.col(column)
    if low is None:
        return table.withColumn("kept", F.lit(False))
    while inside > together and low < high:
        edges = np.linspace(low, high, 1025)
        part = F.least(F.lit(1023), F.floor((value - F.lit(low)) / F.lit((high - low) / 1024)).cast("int"))
        counts = dict(table.where(value.between(low, high)).groupBy(part).count().collect())
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                break
            above += counts[at]
        chosen = table.where(value.between(low, high) & (part == at)).agg(F.min(column), F.max(column), F.count("*")).first()
        if chosen[2] == inside and tuple(chosen[:2]) == (low, high) or edges[1] == edges[0]:
            break
        low, high, inside = chosen
    rank = F.row_number().over(Window.orderBy(F.desc(column), "doc_id"))
    edge = table.where(value.between(low, high)).select("doc_id", column, (rank + above <= k).alias("kept"))
    over = table.where(value > high).select("doc_id", column, F.lit(True).alias("kept"))
    under = table.where(value < low).select("doc_id", column, F.lit(False).alias("kept"))
    return over.union(edge).union(under)


def resample(docs: DataFrame, targets: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of ``docs`` by their likeness to the documents named in ``targets``.

    Returns ``doc_id``, ``score`` (log weight plus noise) and ``kept`` for every row. The noise
    depends on ``doc_id`` and ``seed`` alone, so a rerun draws the same documents, and repeated rows
    score alike. Of equal scores the smaller ``doc_id`` is drawn. A null text counts as an empty one,
    whose log weight is 0; an empty table gives an empty result.
    """
    weights = importance(docs, feature_ratio(docs, targets))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    scored = written(weights.select("doc_id", noisy.alias("score")), "resampling")
    return mark_largest(scored, "score", round(share * scored.count()))


def resample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` drawn by likeness to those labelled good and not toxic, as many in a
    hundred as are good among the labelled."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    share = labels.agg(F.avg(F.col("good").cast("int"))).first()[0] or 0.0
    return resample(read_table(spark, tables_dir, "documents"), labels.where("good"), share)
