"""Near-duplicate documents by the overlap of their word shingles, counted with repeats.

Each document is a multiset of five-word shingles. Its signature is that of weighted
MinHash over Poisson processes: every shingle and unit of its count owns a random process
of points in time, each point falls on one place of the signature, and a place holds the
earliest time that falls on it. Two documents agree at a place with a probability equal to
their multiset (weighted) Jaccard similarity. Counts are split into ranges that double in
width, so a shingle repeated w times costs log(w) processes, and each process stops at the
time by which the signature is full; most shingles then have no point at all.

Signatures are cut into bands; documents that share a band are candidates, and candidates
are compared by their true shingle counts, unless four bits of each place already tell that
they are far apart. A bucket of many documents is not expanded into
pairs: its members are first compared with a few of them, the links found so far are joined
into components, and only members of different components are compared further. Once those
pairs are few, all of them are compared. When a round connects less than half of them, many texts
are alike but not alike enough; then only texts that share one of their rarest shingles are
compared, as any two texts of the least similarity do. So every pair of different texts in a
bucket is compared, told apart by its signatures or shingles, or already connected by verified
links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.hashing import mix, shingle_hashes, text_slices, word_hashes
from omniscore.llm.tables import Writer, passing_tables, read_table, written
from omniscore.operators.components import connected_components
from omniscore.operators.lookup import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8, 20 bands of 4 places miss a pair in 3 of 100,000 cases.
BANDS = 20
BAND_PLACES = 4
PLACES = BANDS * BAND_PLACES
# Four bits of each place, in whole 64-bit numbers: how many places agree is counted without Python.
SKETCH_BITS = 4
SKETCH_PLACES = 64 // SKETCH_BITS
# A pair at the least similarity agrees at fewer places than this many standard deviations
# below the mean in about one of 100,000 cases.
SKETCH_DEVIATIONS = 4.5
BLOCK_SHINGLES = 100_000  # texts are compared in blocks of about this many shingles
CELLS = 1 << 20  # counts by which shingles are ordered, rarest first
CHOSEN = 3  # members of a bucket that its others are compared with in one round

_U = np.uint64
SHINGLE_SET = ["n_shingles", "set_hash_1", "set_hash_2"]


def _points(shingles: np.ndarray, low: int, width: int, until: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The points of each shingle's process for the counts from ``low`` to ``low + width``:
    shingle index, time, random bits."""
    state = mix(shingles ^ _U(low * 2 + 1))
    at, time = np.arange(len(shingles)), np.zeros(len(shingles))
    while len(at):
        time = time - np.log1p(-(state >> _U(11)).astype(np.float64) * 2.0**-53) / width
        early = time <= until[at]
        at, time, state = at[early], time[early], state[early]
        yield at, time, mix(state ^ _U(0xA5A5A5A5))
        state = mix(state + _U(0x632BE59BD9B4E019))


def signatures(shingles: np.ndarray, counts: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` documents given as distinct shingles, their counts and their rows.

    A document without shingles has infinite times throughout.
    """
    totals = np.bincount(rows, weights=counts, minlength=n)
    out = np.full((n, PLACES), np.inf)
    # By this time all places are filled in all but about one in 200 documents.
    until = PLACES * (np.log(PLACES) + 5) / np.maximum(totals, 1)
    todo = totals > 0
    while todo.any():
        own = np.flatnonzero(todo[rows])
        best = np.full(n * PLACES, np.inf)
        low, width = 0, 1
        while len(own):
            at_row, at_count = rows[own], counts[own]
            for at, time, bits in _points(shingles[own], low, width, until[at_row]):
                unit = low + ((bits >> _U(32)) % _U(width)).astype(np.int64)
                real = unit < at_count[at]
                place = (bits[real] & _U(0xFFFFFFFF)) % _U(PLACES)
                np.minimum.at(best, at_row[at[real]] * PLACES + place.astype(np.int64), time[real])
            low, width = low + width, max(low + width, 1)
            own = own[at_count > low]
        best = best.reshape(n, PLACES)
        full = todo & np.isfinite(best).all(axis=1)
        out[full] = best[full]
        todo &= ~full
        until = until * 2
    return out


def _sorted_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shingles, own = shingle_hashes(*word_hashes(data, bounds), SHINGLE_WORDS)
    for first, last in zip(own[:-1], own[1:], strict=True):
        shingles[first:last].sort()
    return shingles, own


def _rows(table: np.ndarray) -> pa.Array:
    """Each row of a table of unsigned numbers as a list of longs."""
    n, width = table.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(table.ravel().view(np.int64))
    )


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, bounds in text_slices(batch.column("text")):
            n = last - first
            shingles, own = _sorted_shingles(data, bounds)
            rows = np.repeat(np.arange(n), np.diff(own))
            new = np.ones(len(shingles), bool)
            new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
            distinct = np.flatnonzero(new)
            counts = np.diff(np.append(distinct, len(shingles)))
            signed = signatures(shingles[distinct], counts, rows[distinct], n)
            places = signed.view(_U).reshape(n, BANDS, BAND_PLACES)
            bands = mix(np.arange(1, BANDS + 1, dtype=_U))[None, :].repeat(n, axis=0)
            for j in range(BAND_PLACES):
                bands = mix(bands ^ places[:, :, j])
            bits = (mix(signed.view(_U)) & _U((1 << SKETCH_BITS) - 1)).reshape(n, -1, SKETCH_PLACES)
            shifts = np.arange(SKETCH_PLACES, dtype=_U) * _U(SKETCH_BITS)
            sketch = np.bitwise_or.reduce(bits << shifts, axis=2)
            sums = []
            for salt in (0x51ED27, 0xC0FFEE1):
                running = np.concatenate([np.zeros(1, _U), np.cumsum(mix(shingles ^ _U(salt)), dtype=_U)])
                sums.append((running[own[1:]] - running[own[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n),
                    batch.column("text_key").slice(first, n),
                    pa.array(np.diff(own)),
                    *map(pa.array, sums),
                    _rows(bands),
                    _rows(sketch),
                ],
                ["doc_id", "text_key", *SHINGLE_SET, "bands", "sketch"],
            )


def _text_key(text: Column) -> Column:
    """Tells the texts under one ``doc_id`` apart."""
    return F.md5(F.coalesce(text, F.lit("")))


def _row_key(doc_id: Column, text_key: Column) -> Column:
    return F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), text_key)


def signature_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, a key of its text, the number and two order-free hashes of its shingles, its band hashes and a
    few bits of each place of its signature."""
    text = docs.select(
        F.col("doc_id").cast("long"), _text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text")
    )
    return text.mapInArrow(
        _sign,
        "doc_id long, text_key string, n_shingles long, set_hash_1 long, set_hash_2 long, bands array<long>, sketch array<long>",
    )


def _numbered_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingles of each text, a repeated one with its repeat number mixed in so that
    all are distinct, and each text's bounds in them."""
    parts, sizes = [np.empty(0, _U)], [np.zeros(1, np.int64)]
    for _, _, data, bounds in text_slices(texts):
        shingles, own = _sorted_shingles(data, bounds)
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[own[:-1][own[:-1] < len(new)]] = True
        at = np.arange(len(shingles))
        repeat = at - np.maximum.accumulate(np.where(new, at, 0))
        shingles = mix(shingles + repeat.astype(_U) * _U(0x9E3779B97F4A7C15))
        for first, last in zip(own[:-1], own[1:], strict=True):
            shingles[first:last].sort()
        parts.append(shingles)
        sizes.append(np.diff(own))
    return np.concatenate(parts), np.cumsum(np.concatenate(sizes))


def _similar_pairs(rows: pa.Table, least: float) -> pa.RecordBatch:
    """The pairs of whole tiles whose multiset Jaccard similarity is ``least`` or more."""
    is_pair = rows.column("other_id").is_valid()
    texts, pairs = rows.filter(pc.invert(is_pair)), rows.filter(is_pair).sort_by("other_id")
    shingles, bounds = _numbered_shingles(texts.column("text"))
    ids = texts.column("doc_id").to_numpy()
    order = np.argsort(ids)
    a, b = pairs.column("doc_id").to_numpy(), pairs.column("other_id").to_numpy()
    at_a, at_b = (order[np.searchsorted(ids, side, sorter=order)] for side in (a, b))
    sizes = np.diff(bounds)
    common = np.zeros(len(a), np.int64)
    runs = np.flatnonzero(np.diff(b, prepend=b[:1] - 1)) if len(b) else []
    for first, last in zip(runs, [*runs[1:], len(b)], strict=True):
        one = shingles[bounds[at_b[first]] : bounds[at_b[first] + 1]]
        others = at_a[first:last]
        own = np.concatenate([shingles[bounds[i] : bounds[i + 1]] for i in others])
        found = one[np.minimum(np.searchsorted(one, own), len(one) - 1)] == own
        starts = np.cumsum(sizes[others]) - sizes[others]
        common[first:last] = np.add.reduceat(found, starts, dtype=np.int64)
    keep = common >= least * (sizes[at_a] + sizes[at_b] - common)
    return pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])


def _similar(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the pairs of each tile; a tile's rows follow each other, over batches too."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tiles = batch.column("tile").to_numpy()
            last = int(np.searchsorted(tiles, tiles[-1]))  # the last tile may go on
            if waiting and (last or waiting[-1].column("tile")[-1].as_py() != tiles[0]):
                yield _similar_pairs(pa.Table.from_batches([*waiting, batch.slice(0, last)]), least)
                waiting = []
            elif last:
                yield _similar_pairs(pa.Table.from_batches([batch.slice(0, last)]), least)
            waiting.append(batch.slice(last))
        if waiting:
            yield _similar_pairs(pa.Table.from_batches(waiting), least)

    return compare


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The similar ones of ``pairs``. A tile holds the pairs between two blocks of documents, and
    each of its texts once, so a text travels once per block it is compared with, not per pair."""
    ends = pairs.select("tile", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    rows = ends.join(texts, "doc_id").select("tile", "doc_id", F.lit(None).cast("long").alias("other_id"), "text")
    rows = rows.union(pairs.select("tile", "a", "b", F.lit(None).cast("string")))
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(_similar(least), "a long, b long")


def _block() -> Column:
    """A block for each document among those of its largest bucket.

    Members of a bucket have about as many shingles as each other, so the bucket is cut
    into as many blocks as keep each near ``BLOCK_SHINGLES``.
    """
    share = F.col("home.count") * F.col("n_shingles") / BLOCK_SHINGLES
    blocks = F.pow(F.lit(2), F.greatest(F.ceil(F.log2(share)), F.lit(0))).cast("long")
    return F.xxhash64("home.bucket", F.pmod(F.xxhash64("doc_id"), blocks))


def _places_agreeing(one: str, other: str) -> Column:
    """At how many places two sketches hold the same bits."""
    first_bits = sum(1 << at for at in range(0, 63, SKETCH_BITS))
    differing = F.lit(0)
    for i in range(PLACES // SKETCH_PLACES):
        bits = F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differing = differing + F.bit_count(bits.bitwiseAND(F.lit(first_bits)))
    return F.lit(PLACES) - differing


def _fewest_places(least: float) -> int:
    """At how many places, at the least, texts of similarity ``least`` agree."""
    agree = least + (1 - least) / 2**SKETCH_BITS
    return int(PLACES * agree - SKETCH_DEVIATIONS * (PLACES * agree * (1 - agree)) ** 0.5)


def _candidates(members: DataFrame, labels: DataFrame, least: float, number: int, all_pairs: bool) -> DataFrame:
    """Pairs of one bucket that no links connect yet: each bucket's unconnected members with
    its chosen members, or with all others. The first choice is the member that meets most
    documents in its buckets, as the original of many altered copies does.

    Texts of similarity ``least`` have shingle numbers whose ratio is at least that and
    signatures that agree at most places, so other pairs are left out.
    """
    labelled = members.join(labels, "doc_id")
    other = F.struct(
        F.col("doc_id").alias("other_id"),
        F.col("n_shingles").alias("other_n"),
        F.col("component").alias("other_component"),
        F.col("sketch").alias("other_sketch"),
        F.col("block").alias("other_block"),
    )
    order = [F.xxhash64("doc_id", F.lit(number * CHOSEN + k)) for k in range(CHOSEN)]
    if number == 0:
        order[0] = -F.col("met")
    picks = [F.min(F.struct(o.alias("order"), other.alias("other")))["other"] for o in order]
    chosen = labelled.groupBy("bucket").agg(F.array(*picks).alias("picks"))
    apart = F.col("component") != F.col("other_component")
    if all_pairs:
        # Of two unconnected members, one at least is not connected with the first choice.
        first = chosen.select("bucket", F.col("picks")[0]["other_component"].alias("other_component"))
        rest = labelled.join(first, "bucket").where(apart).drop("other_component")
        pairs = rest.join(labelled.select("bucket", other.alias("other")).select("bucket", "other.*"), "bucket")
    else:
        pairs = labelled.join(chosen, "bucket").select("*", F.explode("picks").alias("other")).select("*", "other.*")
    fits = F.least("n_shingles", "other_n") >= least * F.greatest("n_shingles", "other_n")
    alike = _places_agreeing("sketch", "other_sketch") >= _fewest_places(least)
    return _tiled(pairs.where(apart & fits & alike))


def _tiled(pairs: DataFrame) -> DataFrame:
    """Each pair once, smaller document first, with the tile of its two blocks."""
    return pairs.select(
        F.least("doc_id", "other_id").alias("a"),
        F.greatest("doc_id", "other_id").alias("b"),
        F.xxhash64(F.least("block", "other_block"), F.greatest("block", "other_block")).alias("tile"),
    ).distinct()


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for first, last, _, _ in text_slices(batch.column("text")):
            shingles, _ = _numbered_shingles(batch.column("text").slice(first, last - first))
            counts += np.bincount((shingles % _U(CELLS)).astype(np.int64), minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(counts[cells])], ["cell", "n"])


def _rare_prefixes(often: np.ndarray, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of each text, rarest first, up to the last one that can be the first in common
    with a text of similarity ``least``, and how many follow each. Shingles alone in their cell are left out."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for first, last, _, _ in text_slices(texts):
                shingles, bounds = _numbered_shingles(texts.slice(first, last - first))
                sizes = np.diff(bounds)
                rows = np.repeat(np.arange(last - first), sizes)
                counts = often[(shingles % _U(CELLS)).astype(np.int64)]
                order = np.lexsort((shingles, counts, rows))
                room = bounds[1:][rows] - 1 - np.arange(len(rows))
                keep = (counts[order] > 1) & (room + 1 >= least * sizes[rows] - 1e-6)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first).take(pa.array(rows[keep])), pa.array(shingles[order][keep].view(np.int64)), pa.array(room[keep])],
                    ["doc_id", "shingle", "room"],
                )

    return choose


def _sharing_rare_shingles(members: DataFrame, labels: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs of unconnected texts that share one of their rarest shingles.

    Texts of ``m`` and ``n`` shingles and a similarity of ``least`` have ``least / (1 + least) * (m + n)``
    of them in common. With all shingles in one order, rarest first, the first common one then
    leaves room for the others in both texts. Altered copies of one text that differ too much
    for a link start with shingles of their own, so they meet nobody.

    Any one order finds all such pairs. How often a shingle occurs is taken from counts over all texts in a
    table of fixed size, so only the few rarest shingles of each text leave the task that reads it.
    """
    labelled = members.join(labels, "doc_id")
    components = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    unsettled = labelled.join(components.where("low < high"), "bucket")
    unsettled = written(
        unsettled.select("doc_id", "n_shingles", "component", "block").distinct(), "near-unsettled"
    )
    own = texts.join(unsettled, "doc_id", "left_semi").select("doc_id", "text")
    counts = own.mapInArrow(_cell_counts, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(CELLS, np.int64)
    often[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    rare = own.mapInArrow(_rare_prefixes(often, least), "doc_id long, shingle long, room long")
    rare = written(rare.join(unsettled, "doc_id"), "near-rare")
    # Of two unconnected texts, one at least is outside the component that holds a shingle most often.
    held = rare.groupBy("shingle", "component").count().groupBy("shingle")
    held = held.agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("n")).where("n > 1")
    outside = rare.join(written(held.select("shingle", "most.component").withColumnRenamed("component", "most"), "near-held"), "shingle")
    outside = outside.where("component <> most")
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in rare.columns if c != "shingle"])
    other = other.withColumnRenamed("other_doc_id", "other_id")
    common = least / (1 + least) * (F.col("n_shingles") + F.col("other_n_shingles")) - 1e-6
    meets = (F.col("room") + 1 >= common) & (F.col("other_room") + 1 >= common)
    return _tiled(outside.join(other, "shingle").where((F.col("component") != F.col("other_component")) & meets))


def _merged(labels: DataFrame, links: DataFrame, write: Writer) -> DataFrame:
    """``labels`` after ``links`` joined some of their components."""
    one, other = (labels.select(F.col("doc_id").alias(end), F.col("component").alias(name)) for end, name in (("a", "one"), ("b", "other")))
    joined = write(links.join(one, "a").join(other, "b").select("one", "other").distinct(), "near-merges")
    ends = joined.select(F.col("one").alias("item"), F.col("one").alias("key")).union(joined.select("other", "one")).distinct()
    new = connected_components(ends.select("item").distinct(), ends).select(F.col("item").alias("component"), F.col("component").alias("new"))
    return labels.join(new, "component", "left").select("doc_id", F.coalesce("new", "component").alias("component"))


def _unconnected(members: DataFrame, labels: DataFrame) -> int:
    """How many pairs share a bucket without being connected (a pair counts in each bucket)."""
    sizes = members.join(labels, "doc_id").groupBy("bucket", "component").count()
    per_bucket = sizes.groupBy("bucket").agg(F.sum("count").alias("n"), F.sum(F.col("count") ** 2).alias("squares"))
    return int(per_bucket.agg(F.sum(F.col("n") ** 2 - F.col("squares")) / 2).first()[0] or 0)


def _groups_of(docs: DataFrame, signed: DataFrame, least: float, write: Writer) -> DataFrame:
    """For each set of shingles, the first row that has it and, where others are linked, the first of its component."""
    worded = signed.where("n_shingles > 0")
    # The smallest id comes first, and rows without one last.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_key")
    first = F.min(F.struct(row.alias("row"), "bands", "sketch")).alias("first")
    classes = worded.groupBy(*SHINGLE_SET).agg(first).select(*SHINGLE_SET, "first.*")
    classes = write(classes.withColumn("doc_id", F.monotonically_increasing_id()), "near-classes")
    buckets = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = write(buckets.groupBy("bucket").count().where("count > 1"), "near-buckets")
    together = write(buckets.join(shared, "bucket"), "near-together")
    met = together.groupBy("doc_id", "n_shingles").agg(
        F.sum("count").alias("met"), F.max(F.struct("count", "bucket")).alias("home")
    )
    items = write(met.select("doc_id", "met", _block().alias("block")), "near-items")
    sketches = classes.select("doc_id", "sketch").join(items, "doc_id")
    members = write(together.drop("count").join(sketches, "doc_id"), "near-members")
    items = items.select("doc_id")
    # One key, so that the join and the removal of repeated rows share a shuffle.
    rows = docs.select(_row_key(F.col("doc_id").cast("long"), _text_key(F.col("text"))).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = classes.join(items, "doc_id").select("doc_id", _row_key(F.col("row.id"), F.col("row.text_key")).alias("row"))
    texts = write(rows.join(broadcast_if_small(wanted), "row").dropDuplicates(["row"]).select("doc_id", "text"), "near-texts")
    few = 2 * members.count()
    labels = items.withColumn("component", F.col("doc_id"))
    number, waiting, stuck, last = 0, _unconnected(members, labels), False, False
    while waiting and not last:
        last = stuck or waiting <= few
        with passing_tables(docs.sparkSession) as passing:
            if waiting > few and stuck:
                pairs = _sharing_rare_shingles(members, labels, texts, least)
            else:
                pairs = _candidates(members, labels, least, number, all_pairs=last)
            found = passing(_links(passing(pairs, "near-pairs"), texts, least), "near-links")
            if not found.isEmpty():
                labels = write(_merged(labels, found, passing), "near-labels")
        before, waiting = waiting, 0 if last else _unconnected(members, labels)
        stuck = waiting >= before / 2
        number += 1
    moved = labels.where("component <> doc_id")
    groups = classes.drop("bands", "sketch").join(moved, "doc_id", "left")
    groups = write(groups.withColumn("component", F.coalesce("component", "doc_id")).drop("doc_id"), "near-labelled")
    # Written, so that both sides of the join are shuffled and a large component can be split.
    firsts = groups.groupBy("component").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    return groups.join(write(firsts.drop("n"), "near-firsts"), "component", "left").select(
        *SHINGLE_SET, "row", F.coalesce("first", "row").alias("first")
    )


def _grouped(docs: DataFrame, least: float) -> DataFrame:
    """What ``near_duplicates`` returns, with the ``text_key`` of each row.

    Texts with equal shingles are a class. Inside, classes go by numbers of their own, so rows
    without an id and ids with several texts are compared like all others.
    """
    signed = written(signature_table(docs), "near-signatures")
    with passing_tables(docs.sparkSession) as passing:
        groups = written(_groups_of(docs, signed, least, passing), "near-groups")
    alone = F.col("first").isNull()
    is_first = F.col("doc_id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))
    return signed.join(groups, SHINGLE_SET, "left").select(
        "doc_id",
        "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("row.id")).alias("class_id"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | is_first).alias("kept"),
    )


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Groups of documents linked by shingle similarities of ``least`` or more.

    Returns one row per row of ``docs``: ``doc_id``; ``class_id``, the smallest document with
    the same shingles and counts; ``component_id``, the smallest document reachable by links;
    ``kept``, true for that document. A text of fewer than five words is one shingle; a null
    text or one without words is linked with nothing. A row without a ``doc_id`` is kept only if
    its group has none with one; of several texts under the smallest ``doc_id`` one is kept.
    """
    return _grouped(docs, least).drop("text_key")


def without_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one of smallest id.

    Of a ``doc_id`` with several texts, only the rows with a dropped text go.
    """
    dropped = _grouped(docs, least).where(~F.col("kept"))
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_text")).alias("dropped")
    same = F.col("own.doc_id").eqNullSafe(F.col("dropped.dropped_id"))
    same &= _text_key(F.col("own.text")) == F.col("dropped.dropped_text")
    return docs.alias("own").join(dropped, same, "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
