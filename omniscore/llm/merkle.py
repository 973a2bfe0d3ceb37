"""Merkle manifest of a table of documents: one digest that vouches for every row.

Each document is a leaf. The leaves of a source, in order of ``doc_id``, are hashed three at a
time, level by level, to the source's subroot, and the subroots, in order of ``source``, to the
root. A document's path holds the digests beside it on the way up, so anyone who trusts the root
can check a single document.

No task sorts or holds a source. Its ids are kept as a bitmap: words of 64 ids, empty ones left
out, merged from all partitions, with counts of the ids before each word, each range of words
and each range of ranges. A document's place among the leaves is then a look-up and the number
of bits before its own. Places make the keys of blocks of 729 slots, each of which one task
reduces by six levels at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omniscore.llm.tables import read_table, written

JOB = "merkle-manifest"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

FAN = 3
BLOCK_LEVELS = 6
BLOCK = FAN**BLOCK_LEVELS
POWERS = [FAN**k for k in range(40)]

WORD_BITS = 6
RANGE_BITS = [16, 21]  # words in a range, ranges in a range of ranges

PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of the fields: ``-`` for null, else byte count, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of the digests of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to by ``path``; another one than the manifest's if the
    document is not the one that the manifest was made of."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _earlier(cells: DataFrame, group: list[Column | str]) -> Column:
    """How many leaves lie in earlier cells of the group."""
    before = Window.partitionBy(*group).orderBy("known", "cell").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(before), F.lit(0))


def _directory(leaves: DataFrame) -> DataFrame:
    """Each word of the bitmaps with the leaves ``before`` it and the ``total`` of its tree."""
    bit = F.expr(f"shiftleft(1L, cast(key & {(1 << WORD_BITS) - 1} AS int))")
    words = leaves.groupBy("tree", "known", F.shiftright("key", WORD_BITS).alias("cell"))
    tiers = [written(words.agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n")), JOB)]
    for bits in RANGE_BITS:
        ranges = tiers[-1].groupBy("tree", "known", F.shiftright("cell", bits).alias("cell"))
        tiers.append(ranges.agg(F.sum("n").alias("n")))
    top = tiers.pop()
    total = F.sum("n").over(Window.partitionBy("tree"))
    found = top.select("tree", "known", "cell", _earlier(top, ["tree"]).alias("before"), total.alias("total"))
    for cells, bits in zip(reversed(tiers), reversed(RANGE_BITS), strict=True):
        upper = found.select("tree", "known", F.col("cell").alias("range"), F.col("before").alias("start"), "total")
        cells = cells.withColumn("range", F.shiftright("cell", bits))
        within = cells.withColumn("before", _earlier(cells, ["tree", "known", "range"]))
        found = within.join(upper, ["tree", "known", "range"]).withColumn("before", F.col("before") + F.col("start"))
        found = found.drop("range", "start")
    return found


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves with their ``place`` in their tree and the ``total`` of its leaves."""
    cell = ["tree", "known", "cell"]
    leaves = leaves.withColumn("cell", F.shiftright("key", WORD_BITS))
    words = written(_directory(leaves), JOB)
    single = F.bit_count("bits") == F.col("n")
    earlier_bits = F.expr(f"bits & ~shiftleft(-1L, cast(key & {(1 << WORD_BITS) - 1} AS int))")
    by_bits = leaves.join(words.where(single), cell).withColumn("within", F.bit_count(earlier_bits))
    # Words with an id that several rows share: their few leaves are numbered one by one.
    number = F.row_number().over(Window.partitionBy(*cell).orderBy("key", "digest")) - 1
    by_number = leaves.join(words.where(~single), cell).withColumn("within", number)
    out = by_bits.unionByName(by_number)
    return out.select("tree", (F.col("before") + F.col("within")).alias("place"), "total", "digest", "row")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(nodes, r * FAN + 1, FAN), ""), 256))


def _blocks(nodes: DataFrame, done: int) -> DataFrame:
    """The nodes in arrays of ``BLOCK`` slots, reduced by up to ``BLOCK_LEVELS`` levels.

    ``done`` levels lie below. ``level0`` and up hold the digests of each level, ``top`` the
    last one, which is alone.
    """
    slots = F.sort_array(F.collect_list(F.struct("place", "digest", "row")))
    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", block).agg(F.max("total").alias("total"), slots.alias("slots"))
    height = F.size(F.filter(F.array(*map(F.lit, POWERS)), lambda p: p < F.col("total"))) - done
    blocks = blocks.withColumn("height", F.least(F.greatest(height, F.lit(0)), F.lit(BLOCK_LEVELS)))
    blocks = blocks.withColumn("level0", F.col("slots.digest")).withColumn("top", F.col("level0"))
    for k in range(1, BLOCK_LEVELS + 1):
        blocks = blocks.withColumn(f"level{k}", F.when(F.col("height") >= k, _parents(F.col(f"level{k - 1}"))))
        blocks = blocks.withColumn("top", F.coalesce(f"level{k}", "top"))
    return blocks.withColumn("top", F.get("top", F.lit(0)))


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the leaves up to one block per tree."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    rounds: list[DataFrame] = []
    while not rounds or FAN ** (BLOCK_LEVELS * len(rounds)) < most:
        rounds.append(written(_blocks(nodes, BLOCK_LEVELS * len(rounds)), JOB))
        upper = [F.col("block").alias("place"), "total", F.col("top").alias("digest"), F.lit(0).alias("row")]
        nodes = rounds[-1].select("tree", *upper)
    return rounds


def _steps(slot: Column) -> Column:
    """What lies before and after a slot's node in its run, for each level of its block."""
    steps = []
    for k in range(BLOCK_LEVELS):
        nodes, at = F.col(f"level{k}"), F.floor(slot / FAN**k).cast("int")
        first = F.floor(at / FAN).cast("int") * FAN
        before = F.array_join(F.slice(nodes, first + 1, at - first), "")
        after = F.array_join(F.slice(nodes, at + 2, first + FAN - 1 - at), "")
        steps.append(F.when(F.col("height") > k, F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps)).cast(PATH)


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf of ``rounds`` with its ``path``; ``above`` has what follows it, for each tree."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        # Steps join the slots inside the array, so that no row is copied with a whole block.
        with_steps = F.transform("slots", lambda slot, i: F.struct(slot.alias("slot"), _steps(i).alias("steps")))
        nodes = blocks.join(above, ["tree", "block"]).select("tree", "subroot", "rest", F.inline(with_steps))
        nodes = nodes.select("tree", "subroot", "rest", "slot.*", "steps")
        path = F.concat("steps", "rest")
        above = nodes.select("tree", "subroot", F.col("place").alias("block"), path.alias("rest"))
    return nodes.select("tree", "place", "digest", "row", "subroot", path.alias("path"))


def _in_order(subroots: DataFrame) -> DataFrame:
    """The subroots as leaves of one tree, placed by their source."""
    # Row ids hold the number of the sorted part in their upper bits and the row in the others.
    rows = written(subroots.orderBy("source_key").withColumn("id", F.monotonically_increasing_id()), JOB)
    parts = rows.groupBy(F.shiftright("id", 33).alias("part")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    total = F.lit(rows.count())
    placed = rows.withColumn("part", F.shiftright("id", 33)).join(parts, "part")
    place = F.col("before") + F.col("id") % (1 << 33)
    placed = placed.select(place.alias("place"), "digest", F.col("source_key").alias("row"))
    return placed.withColumns({"tree": F.lit(""), "total": total})


def manifest(docs: DataFrame, extra: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``place`` among the source's leaves,
    ``leaf``, ``subroot``, ``root``, ``path`` and ``extra``, a small value to carry along.

    Digests are lowercase hex. ``path`` holds, for each level, the digests before and after the
    own node in its run, joined. Nulls differ from empty texts; a null source is a source of its
    own and comes first. Rows without a ``doc_id`` come first in their source, by a hash of their
    content. Rows that share an id follow each other by digest; repeated rows are leaves too.
    """
    leaf = leaf_digest(*[F.col(f) for f in FIELDS])
    row = F.struct("doc_id", "source", (F.lit(None).cast("string") if extra is None else extra).alias("extra"))
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    known = F.col("doc_id").isNotNull()
    leaves = docs.select(tree.alias("tree"), known.alias("known"), leaf.alias("digest"), row.alias("row"))
    by_content = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    leaves = written(leaves.withColumn("key", F.coalesce(F.col("row.doc_id").cast("long"), by_content)), JOB)

    rounds = _reduced(written(_placed(leaves), JOB))
    subroots = rounds[-1].select(F.col("tree").alias("source_key"), F.col("top").alias("digest"))
    upper = _reduced(_in_order(subroots))
    roots = upper[-1].select("top").take(1)
    nothing = upper[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("rest"))
    sources = _paths(upper, nothing)
    above = sources.select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    found = _paths(rounds, written(above, JOB))
    root = F.lit(roots[0][0] if roots else None).cast("string")
    digests = [F.col("digest").alias("leaf"), "subroot", root.alias("root"), "path"]
    return found.select("row.doc_id", "row.source", "place", *digests, "row.extra")


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all ``documents``."""
    return manifest(read_table(spark, tables_dir, "documents")).drop("extra")
