"""Exact deduplication by a tree-merge of sorted digest runs.

Every input partition sorts the digests of its texts into a run and keeps one entry per
digest: the identifier that stays and the number of copies. Runs are then merged in
rounds: runs whose numbers differ only in their lowest bits meet, and each merge again
keeps one entry per digest. A merge is itself dealt out by digest, so no task ever holds a
whole run, and a text copied into a third of all rows is one entry per run from the first
step on. Entries merge only if SHA-256, byte length and a second, independent hash agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.tables import read_table, written

RUN_BITS = 6  # partitions are numbered into 64 runs
ROUND_BITS = 3  # eight runs meet in each merge

KEY = ["text_sha256", "n_bytes", "second_hash"]


# The id that stays only where no row has one.
LAST_TO_KEEP = {"min": (1 << 63) - 1, "max": -(1 << 63)}


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the digest columns of every text; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"),
    )


def _merge_sorted(keep: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Merge equal neighbours of a sorted stream; the last entry waits for the next batch."""
    by = ["run", *KEY]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            if waiting is not None:
                batch = pd.concat([waiting, batch], ignore_index=True)
            merged = batch.groupby(by, sort=False, as_index=False).agg({"keep_id": keep, "with_id": "sum", "copies": "sum"})
            waiting = merged.tail(1)
            yield merged.iloc[:-1]
        if waiting is not None:
            yield waiting

    return merge


def merge_runs(table: DataFrame, keep: str = "min") -> DataFrame:
    """One row per distinct text of a ``digests`` table: its key, ``keep_id`` and ``copies``."""
    merge = _merge_sorted(keep)
    schema = "run int, text_sha256 string, n_bytes long, second_hash long, keep_id long, with_id long, copies long"
    runs = table.select(
        F.expr(f"spark_partition_id() % {1 << RUN_BITS}").cast("int").alias("run"),
        *KEY,
        # A column with nulls would reach pandas as floats, which large ids do not fit.
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_TO_KEEP[keep])).alias("keep_id"),
        F.col("doc_id").isNotNull().cast("long").alias("with_id"),
        F.lit(1).cast("long").alias("copies"),
    )
    runs = runs.sortWithinPartitions("run", *KEY).mapInPandas(merge, schema)
    for _ in range(RUN_BITS // ROUND_BITS):
        runs = runs.withColumn("run", F.shiftright("run", ROUND_BITS))
        runs = runs.repartition("run", "text_sha256").sortWithinPartitions("run", *KEY)
        runs = runs.mapInPandas(merge, schema)
    return runs.withColumn("keep_id", F.when(F.col("with_id") > 0, F.col("keep_id"))).drop("run", "with_id")


def exact_duplicates(docs: DataFrame, keep: str = "min") -> DataFrame:
    """Which document stays of each group of equal texts.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` of
    the equal texts, or the largest with ``keep="max"``), ``group_size``, ``kept`` and
    ``text_sha256``. Texts are compared as they are. All null and empty texts are one group.
    A row without a ``doc_id`` stays only if no equal text has one; repeated rows, which share
    ``doc_id`` and text, are marked alike. An empty table gives an empty result.
    """
    table = written(digests(docs), "exact-dedup")
    repeated = merge_runs(table, keep).where("copies > 1")
    keep_id = F.coalesce("keep_id", F.col("doc_id").cast("long"))
    return table.join(repeated, KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id").cast("long")).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame, keep: str = "min") -> DataFrame:
    """``docs`` with only the document that stays of each group of equal texts.

    Of a ``doc_id`` with several texts, only the rows with a dropped text go.
    """
    dropped = exact_duplicates(docs, keep).where(~F.col("kept"))
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_text")).alias("dropped")
    text = F.sha2(F.coalesce("own.text", F.lit("")), 256)
    same = F.col("own.doc_id").eqNullSafe(F.col("dropped.dropped_id")) & (text == F.col("dropped.dropped_text"))
    return docs.alias("own").join(dropped, same, "left_anti").select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``; the latest document (largest id) stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="max")
