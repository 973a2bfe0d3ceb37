"""Mixing sources to target weights with a budget of tokens.

Sources form a tree: domain, language, source. The budget flows down it by weight. A branch
never gets more than its documents give in the allowed number of epochs; what it cannot
use goes to its siblings by their weights, and only what a whole branch cannot use reaches
the siblings of its parent. Each source then takes whole epochs and a prefix of one more,
in an order drawn from the seed anew for each epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from omniscore.llm.tables import read_table, written

LEVELS = ("domain", "lang", "source")
ORDER_BITS = 12  # a source's order is cut into 4096 stretches; only one is ever sorted

# Relative weights of branches, by their path from the root; others weigh 1.
TARGETS = {
    ("long",): 0.4,
    ("short",): 0.6,
    ("long", "en"): 2.0,
    ("short", "en"): 2.0,
}


def tokens_of(text: Column) -> Column:
    """The usual estimate of one token for four bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def domain_of(text: Column) -> Column:
    """Long texts, of 8,000 bytes or more, and short ones are domains of their own."""
    return F.when(F.octet_length(text) >= 8000, "long").otherwise("short")


def share_out(
    sizes: dict[tuple[str, ...], float], weights: dict[tuple[str, ...], float], budget: float
) -> dict[tuple[str, ...], float]:
    """Split ``budget`` over leaves that can take ``sizes``, by the weights of the branches."""

    def below(path: tuple[str, ...], leaves: dict, amount: float) -> dict:
        if set(leaves) == {path}:
            return {path: min(amount, leaves[path])}
        branches: dict[tuple[str, ...], dict] = {}
        for leaf, size in leaves.items():
            branches.setdefault(leaf[: len(path) + 1], {})[leaf] = size
        room = {b: sum(own.values()) for b, own in branches.items()}
        weight = {b: weights.get(b, 1.0) for b in branches}
        given, open_branches, left = {}, sorted(b for b in branches if weight[b] > 0), amount
        while open_branches:
            total = sum(weight[b] for b in open_branches)
            short = [b for b in open_branches if room[b] <= left * weight[b] / total]
            if not short:
                given |= {b: left * weight[b] / total for b in open_branches}
                break
            given |= {b: room[b] for b in short}
            left -= sum(room[b] for b in short)
            open_branches = [b for b in open_branches if b not in short]
        return {leaf: x for b, own in branches.items() for leaf, x in below(b, own, given.get(b, 0.0)).items()}

    return below((), sizes, budget) if sizes else {}


def mix_sources(
    docs: DataFrame,
    weights: dict[tuple[str, ...], float],
    share: float,
    epochs: int = 1,
    seed: int = 0,
    levels: tuple[str, ...] = LEVELS,
) -> DataFrame:
    """Choose documents whose tokens follow the weights, ``share`` of all tokens in total.

    ``docs`` has ``doc_id``, ``tokens`` and the columns of ``levels``. Returns a row each time a
    document is used: these columns and ``epoch``, from 0. A source's last document may exceed
    its budget. A null level is a branch of its own, named ``""``. Only totals per source come
    to the driver.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    table = written(docs.select(F.col("doc_id").cast("long"), F.col("tokens").cast("long"), *named), "mixing")
    totals = {tuple(r[:-1]): r[-1] for r in table.groupBy(*levels).agg(F.sum("tokens")).collect()}
    budgets = share_out({k: v * epochs for k, v in totals.items()}, weights, share * sum(totals.values()))
    plan = [(*leaf, int(b // totals[leaf]), float(b % totals[leaf])) for leaf, b in budgets.items()]
    fields = ", ".join(f"{c} string" for c in levels)
    plan = docs.sparkSession.createDataFrame(plan, f"{fields}, whole int, rest double")
    leaf = [*levels]
    # The plan has a row for each total collected above.
    drawn = table.join(F.broadcast(plan), leaf).withColumn("place", F.xxhash64("doc_id", "whole", F.lit(seed)))
    drawn = drawn.withColumn("stretch", F.shiftrightunsigned("place", 64 - ORDER_BITS))
    stretches = drawn.groupBy(*leaf, "rest", "stretch").agg(F.sum("tokens").alias("here"))
    upto = Window.partitionBy(*leaf).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("before", F.coalesce(F.sum("here").over(upto), F.lit(0)))
    last = stretches.where("before < rest and before + here >= rest").select(
        *leaf, F.col("stretch").alias("last"), "before"
    )
    drawn = drawn.join(F.broadcast(last), leaf, "left")
    order = Window.partitionBy(*leaf).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    split = drawn.where("stretch = last").withColumn("ahead", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    chosen = drawn.where("rest > 0 and stretch < last").withColumn("epoch", F.col("whole"))
    edge = split.where("before + ahead < rest").withColumn("epoch", F.col("whole"))
    full = drawn.where("whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)))
    out = ["doc_id", "tokens", *levels, "epoch"]
    return full.select(*out).union(chosen.select(*out)).union(edge.select(*out))


def _described(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    return docs.select("doc_id", "lang", "source", tokens_of(text).alias("tokens"), domain_of(text).alias("domain"))


def mixed(docs: DataFrame, share: float = 0.8, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` chosen for the target weights, none of them twice.

    Rows are told apart by id and text, so those without an id can be chosen too.
    """
    row = F.xxhash64("doc_id", "text")
    chosen = mix_sources(_described(docs.withColumn("doc_id", row)), TARGETS, share, seed=seed)
    chosen = chosen.select(F.col("doc_id").alias("chosen_row")).distinct()
    return docs.join(chosen.alias("chosen"), row == F.col("chosen.chosen_row"), "left_semi").select(*docs.columns)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture of ``documents`` as large as the table, using a document up to three times."""
    return mix_sources(_described(read_table(spark, tables_dir, "documents")), TARGETS, share=1.0, epochs=3)
