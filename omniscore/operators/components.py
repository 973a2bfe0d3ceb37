"""Connected components of items linked through shared keys.

Items and keys form a bipartite graph; two items are connected when a chain of shared
keys joins them. Labels start as each item's own id and the smallest label is spread
through the keys until nothing changes, so every item ends with the smallest id of its
component. Each round also replaces a label by the label of that label (pointer jumping),
so long chains settle in far fewer rounds than their length. No step pairs up the items
of one key: a key shared by a third of all items costs one row per item, and its minimum
is combined map-side.

Rounds are semi-naive: a key offers its label again only when it dropped in the previous
round, and only items whose label dropped update their keys. Late rounds touch a small
frontier, which is broadcast when the count taken while writing it is within a bound, so the edge list is scanned
instead of shuffled.

A key held by one item links nothing, and keys with the same smallest item link their items
alike. So before the first round every shared key is replaced by its smallest item, and only
the different pairs that remain take part in the rounds.

The edge list is written once and each round's labels are written as tables under the
session's checkpoint folder, so the plan of a round never grows with the number of
rounds, each round is computed exactly once, and a lost executor only recomputes part
of the current round. A round's tables are removed once the next ones are written.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from omniscore.sinks.snapshot import new_run_folder, remove_made, shuffles_freed

# A frontier of changed items or keys up to this many rows (two ids each, some 20 MB)
# is broadcast to the edge scan; a larger one is joined by shuffle.
FRONTIER_BROADCAST_ROWS = 200_000


def _materialize(df: DataFrame, path: str, flag: str | None = None) -> tuple[DataFrame, int]:
    """Write ``df`` to ``path`` and read it back, counting rows with ``flag`` set during the write."""
    n = 0
    if flag:
        obs = Observation(f"count-{flag}")
        df = df.observe(obs, F.count_if(F.col(flag)).alias("n"))
    with shuffles_freed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    if flag:
        n = obs.get["n"]
    return df.sparkSession.read.parquet(path), n


def _frontier(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its counted size is within the bound."""
    return F.broadcast(df) if rows <= FRONTIER_BROADCAST_ROWS else df


def _shared_edges(edges: DataFrame, root: str) -> DataFrame:
    """The edges of keys that several items hold, each key named by its smallest item."""
    held = edges.groupBy("key").agg(F.min("item").alias("first"), F.count("*").alias("n"))
    shared, _ = _materialize(held.where("n > 1").drop("n"), f"{root}/shared")
    # Both sides of the join are shuffled, so that a key that very many items hold can be split.
    linked = edges.join(shared, "key").select("item", F.col("first").alias("key")).distinct()
    linked, _ = _materialize(linked, f"{root}/edges")
    remove_made(edges.sparkSession, f"{root}/shared")
    return linked


def connected_components(
    items: DataFrame, edges: DataFrame, work_dir: str | None = None
) -> DataFrame:
    """Label each item with the smallest item id of its component.

    ``items``: one row per item, column ``item``. ``edges``: distinct ``(item, key)``
    pairs; they are read twice. Returns ``item, component``. ``work_dir`` holds the per-round tables (a new
    folder under the checkpoint folder by default). Every round lowers a label or is the last.
    """
    spark = items.sparkSession
    root = work_dir or new_run_folder(spark, "components")
    edges = _shared_edges(edges.select("item", "key"), root)
    # Round 0: every item is its own label, so a key's label is its smallest item.
    labels = items.select("item", F.col("item").alias("label"))
    first = edges.groupBy("key").agg(F.min("item").alias("label"), F.lit(True).alias("changed"))
    key_step, n_changed = _materialize(first, f"{root}/keys-0", "changed")
    keys = key_step.drop("changed")
    changed_keys = keys
    for i in count(1):
        frontier = _frontier(changed_keys, n_changed)
        offered = edges.join(frontier, "key").groupBy("item").agg(F.min("label").alias("offer"))
        spread = labels.join(offered, "item", "left").select(
            "item", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # Pointer jumping: a label is itself an item of the component whose own label is
        # never larger, so taking the label's label halves chains instead of walking them.
        # Written first, so that both sides of the join are shuffled and a label that most
        # items hold can be split.
        spread, _ = _materialize(spread, f"{root}/offers-{i}")
        parent = spread.select(F.col("item").alias("label"), F.col("label").alias("parent_label"))
        new_label = F.least("label", F.coalesce("parent_label", "label"))
        step = spread.join(parent, "label", "left").select(
            "item", new_label.alias("label"), (new_label < F.col("old")).alias("moved")
        )
        step, n_moved = _materialize(step, f"{root}/labels-{i}", "moved")
        labels = step.drop("moved")
        remove_made(spark, f"{root}/offers-{i}")
        if i > 1:
            remove_made(spark, f"{root}/labels-{i - 1}")
        if n_moved == 0:
            remove_made(spark, f"{root}/keys-{i - 1}")
            remove_made(spark, f"{root}/edges")
            return labels.withColumnRenamed("label", "component")
        moved = _frontier(step.where("moved").select("item", "label"), n_moved)
        lowered = edges.join(moved, "item").groupBy("key").agg(F.min("label").alias("lower"))
        key_step = keys.join(lowered, "key", "left").select(
            "key",
            F.least("label", F.coalesce("lower", "label")).alias("label"),
            F.coalesce(F.col("lower") < F.col("label"), F.lit(False)).alias("changed"),
        )
        key_step, n_changed = _materialize(key_step, f"{root}/keys-{i}", "changed")
        remove_made(spark, f"{root}/keys-{i - 1}")
        keys = key_step.drop("changed")
        changed_keys = key_step.where("changed").drop("changed")
