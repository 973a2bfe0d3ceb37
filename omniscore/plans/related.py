"""Datasets related by the genes and proteins they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omniscore.operators.lookup import grouped_side
from omniscore.plans.xrefs import linked_documents
from omniscore.sinks.snapshot import written_once
from omniscore.sources import TableFolder

MOST_RELATED = 10
TOLERANCE = 0.01


def telling_ids(catalog: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``_id, key, weight``: each document's cross-references but its commonest ones.

    An id that n documents hold weighs 1/n. A document leaves out as many of its commonest ids
    as together weigh at most half the ``tolerance``, so a pair of documents loses no more than the
    whole of it. An id stays only where enough ids as common stand beside it: one in a third of
    a large catalog stays nowhere.
    """
    docs = linked_documents(catalog)
    held = docs.select("_id", F.explode("ids").alias("key")).where(F.col("key").isNotNull())
    held = written_once(held, "cross-references")
    weights = held.groupBy("key").agg((1 / F.count("*")).alias("weight")).where("weight < 1")
    held = held.join(grouped_side(weights, "cross-reference-weights"), "key")
    # The least weight comes first; rounding must not reach the tolerance.
    left_out = F.sum("weight").over(Window.partitionBy("_id").orderBy("weight", "key"))
    held = held.withColumn("__left_out", left_out)
    return held.where(F.col("__left_out") > tolerance / 2 * (1 - 1e-6)).select("_id", "key", "weight")


def related_datasets(catalog: DataFrame, most: int = MOST_RELATED, tolerance: float = TOLERANCE) -> DataFrame:
    """The ``most`` documents with the largest summed weight of shared ids, for each document.

    ``relatedness`` is at most ``tolerance`` below the true sum, and so is every rank's value. Ties
    are ranked by id. Documents that share nothing have no row.
    """
    ids = written_once(telling_ids(catalog, tolerance), "telling-ids")
    others = ids.select("key", F.col("_id").alias("related_id"))
    pairs = ids.join(others, "key").where(F.col("_id") != F.col("related_id"))
    sums = pairs.groupBy("_id", "related_id").agg(F.sum("weight").alias("relatedness"))
    order = Window.partitionBy("_id").orderBy(F.desc("relatedness"), "related_id")
    ranked = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("_id", "rank", "related_id", "relatedness")


def related_datasets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten datasets most related to each dataset of the catalog."""
    return related_datasets(TableFolder(spark, tables_dir).catalog())
