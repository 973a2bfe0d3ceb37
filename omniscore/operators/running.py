"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omniscore.sinks.snapshot import written_once


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    match = F.lit(True)
    for c in columns:
        match = match & left[c].eqNullSafe(right[c])
    return match


def running_totals(rows: DataFrame, groups: list[str], order: str, value: str) -> DataFrame:
    """``rows`` with ``running``, the sum of ``value`` up to the row within its group, and ``total``,
    that of the whole group. A group holds each value of ``order`` once; nulls form groups.

    The rows are dealt to ranges in order, so a large group spans many tasks. Each range adds
    up its own rows, and the sums of the ranges before it, a row per range and group, are added.
    """
    ranged = rows.repartitionByRange(*groups, order).withColumn("__range", F.spark_partition_id())
    # Written, as a repeated task could draw other ranges.
    ranged = written_once(ranged, "running-totals")
    parts = ranged.groupBy(*groups, "__range").agg(F.sum(value).alias("__sum"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__sum").over(earlier), F.lit(0))
    parts = parts.select(*groups, "__range", before.alias("__before"), F.sum("__sum").over(whole).alias("total"))
    within = Window.partitionBy(*groups, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("running", F.sum(value).over(within))
    joined = summed.join(parts, _same(summed, parts, [*groups, "__range"]))
    return joined.select(*[summed[c] for c in rows.columns], (F.col("running") + F.col("__before")).alias("running"), "total")
