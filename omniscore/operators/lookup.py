"""Keyed lookups: "last line wins" tables and joins against small lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniscore.sinks.snapshot import written_once

# Lookups up to this many rows (a key and a value each, some tens of MB) are broadcast;
# larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 200_000


def latest_per_key(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per non-null key holding ``values`` from the row with the greatest ``order``.

    Aggregated with ``max_by`` so the work is combined map-side: a key delivered in a
    third of all rows still shuffles one row per input split.
    """
    packed = F.struct(*[F.col(v) for v in values], F.col(order).alias("__order"))
    latest = (
        df.where(not_null_key(keys))
        .groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("__latest"))
    )
    return latest.select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values], F.col("__latest.__order").alias(order))


def denominator_lookup(denominators: DataFrame) -> DataFrame:
    """``omics_type -> denominator`` from the delivered file, later lines winning.

    Types match exactly (case and spaces count); a line without a type is ignored. The
    text is cast as a whole number, so a malformed denominator fails the job.
    """
    latest = latest_per_key(denominators, ["omics_type"], "line_no", ["denominator"])
    return latest.select("omics_type", F.col("denominator").cast("int").alias("denominator"))


def broadcast_if_small(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint once its row count is known to be under ``limit``.

    Over the limit the frame is returned as is and the join shuffles (with adaptive
    skew handling) instead of shipping an unbounded table to every executor.
    """
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def grouped_side(grouped: DataFrame, job: str) -> DataFrame:
    """A grouped table made ready for a join on its keys, where the other side may hold one key
    in very many rows.

    Adaptive execution splits such a key only when both sides come straight from a shuffle,
    not when one is still partitioned by its grouping. Read back from files it is shuffled
    for the join, or broadcast when it is small.
    """
    return broadcast_if_small(written_once(grouped, job))


def lookup_denominator(docs: DataFrame, lookup: DataFrame, type_col: str = "primary_type") -> DataFrame:
    """Attach the denominator of ``type_col`` to each row; 0 where the type has none."""
    lk = broadcast_if_small(lookup).withColumnRenamed("omics_type", "__type")
    joined = docs.join(lk, docs[type_col] == lk["__type"], "left")
    return joined.drop("__type").withColumn("denominator", F.coalesce(F.col("denominator"), F.lit(0)))


def not_null_key(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
