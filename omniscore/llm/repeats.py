"""Removal of long byte strings that occur more than once in the corpus.

Every window of ``LENGTH`` bytes is anchored at its smallest hashed 101-byte string, so equal
windows have equal anchors at equal places. Windows whose anchor occurs once are unique.
Around every other anchor the surrounding bytes, up to all windows that hold it, are cut out.
An anchor is half a window long: common phrases, which stand in ever more surroundings as the corpus
grows, are then too short to be one, and the cuts are narrower.

The cuts that share an anchor come from all over the corpus and are aligned at it. They are
ordered column by column: each step takes one more column of bytes and parts the order stably by
it, and the common length of neighbours follows from that of the step before. Neighbours with
``LENGTH`` bytes in common are a repeated interval. Equal cuts are merged first, so a passage in a third of all documents is one cut.

A phrase shorter than a window can stand in very many different surroundings. The cuts of such an
anchor are not merged in one task: digests of their windows are counted instead, and only for
cuts that share with another the bytes common to all windows of a stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.hashing import _BASE, _BYTE_VALUES, _INVERSE, _power_table, mix, text_slices
from omniscore.llm.tables import Writer, passing_tables, read_table, written

LENGTH = 200
ANCHOR = 101
BEFORE = LENGTH - ANCHOR  # bytes before an anchor that a window holding it can have
WIDTH = BEFORE + LENGTH
CUTS_PER_TASK = 20_000
CROWDED = 2_000  # distinct surroundings of an anchor that are still merged in one task
ANCHOR_SLICE = 512 << 10  # bytes of text whose anchors are found at once, at some 60 bytes of memory each
STRETCH = 10  # the 100 places where a window can begin are 10 stretches of 10

_U = np.uint64
_SIGNS = _BYTE_VALUES.copy()
_SIGNS[_SIGNS == 0] = mix(np.flatnonzero(_SIGNS == 0).astype(_U) + _U(1000))


def _slide(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``n`` neighbours."""
    width = 1
    while 2 * width <= n:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (n - width)], values[n - width :]) if n > width else values


def anchors_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows inside the rows of a slice."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, _U)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_SIGNS[data] * _power_table(len(data), _BASE), out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _power_table(len(data), _INVERSE)[: len(data) - ANCHOR + 1])
    smallest = _slide(hashes, BEFORE + 1, np.minimum)
    for end in bounds[1:-1]:  # no window crosses into the next row
        smallest[max(end - LENGTH + 1, 0) : end] = 0
    around = np.concatenate([np.zeros(BEFORE, _U), smallest, np.zeros(BEFORE, _U)])
    places = np.flatnonzero(_slide(around, BEFORE + 1, np.maximum) == hashes)
    return places, hashes[places]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, _, data, bounds in text_slices(batch.column("text"), ANCHOR_SLICE):
            places, hashes = anchors_of(data, bounds)
            row = np.searchsorted(bounds, places, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[first + row]), pa.array((places - bounds[row]).astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["doc_id", "place", "anchor"],
            )


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes around each anchor, and how many of the bytes before it there are."""
    names = ["doc_id", "anchor", "first", "before", "bytes", "digest"]
    rows: list[tuple] = []
    for batch in batches:
        for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["found"], strict=True):
            data = text.encode()
            for at in found:
                place = at["place"]
                first = max(place - BEFORE, 0)
                cut = data[first : place + LENGTH]
                digest = hashlib.blake2b(cut, digest_size=16).digest()
                rows.append((doc_id, at["anchor"], first, place - first, cut, digest))
            if len(rows) >= CUTS_PER_TASK:
                yield pd.DataFrame(rows, columns=names)
                rows = []
    yield pd.DataFrame(rows, columns=names)


def repeated_windows(cuts: list[bytes], before: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which windows of aligned cuts occur in another cut of the same anchor.

    Returns a table of cuts by columns: true where the window that begins there is repeated.
    """
    n = len(cuts)
    symbols = np.full((WIDTH, n), 256, np.int16)  # 256: outside the document
    for k, (cut, b) in enumerate(zip(cuts, before, strict=True)):
        symbols[BEFORE - b : BEFORE - b + len(cut), k] = np.frombuffer(cut, np.uint8)
    _, group = np.unique(anchors, return_inverse=True)
    order = np.argsort(group, kind="stable")
    common = np.zeros(n, np.int64)  # bytes in common with the one before in the order, back from this column
    new_group = np.ones(n, bool)
    new_group[1:] = group[order][1:] != group[order][:-1]
    common[~new_group] = 0
    repeated = np.zeros((n, BEFORE + 1), bool)
    for column in range(WIDTH):
        symbol = symbols[column, order]
        key = group[order] * 257 + symbol
        if (key[1:] < key[:-1]).any():
            moved = np.argsort(key, kind="stable")
            low, high = moved[:-1] + 1, moved[1:] + 1
            # Between two that stay in step lie only others of their group: the least in common counts.
            same = key[moved][1:] == key[moved][:-1]
            least = np.zeros(n, np.int64)
            pairs = np.stack([low[same], high[same]], axis=1).ravel()
            if len(pairs):
                least[1:][same] = np.minimum.reduceat(np.append(common, 0), pairs)[::2]
            order, key, common = order[moved], key[moved], least
        same = np.zeros(n, bool)
        same[1:] = (key[1:] == key[:-1]) & (key[1:] % 257 != 256)
        common = np.where(same, common + 1, 0)
        if column >= LENGTH - 1:
            long = common >= LENGTH
            long[:-1] |= long[1:]
            repeated[order[long], column - LENGTH + 1] = True
    return repeated


def _merge(cuts: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated windows in each distinct cut, as first and last begin within the cut."""
    alone = ~cuts["anchor"].duplicated(keep=False) | (cuts["n"] > 1)
    whole = cuts[cuts["n"] > 1]
    out = [(a, d, 0, len(b) - LENGTH) for a, d, b in zip(whole["anchor"], whole["digest"], whole["bytes"], strict=True) if len(b) >= LENGTH]
    if not alone.all():
        shared = cuts[cuts["anchor"].isin(cuts.loc[~alone, "anchor"])]
        before = shared["before"].to_numpy()
        repeated = repeated_windows(list(shared["bytes"]), before, shared["anchor"].to_numpy())
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = BEFORE - before[row]
        anchor, digest, n = (shared[c].to_numpy()[row] for c in ("anchor", "digest", "n"))
        single = n == 1
        out += zip(anchor[single], digest[single], (first - shift)[single], (last - 1 - shift)[single], strict=True)
    return pd.DataFrame(out, columns=["anchor", "digest", "run_first", "run_last"])


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each stretch of begins in a cut, the digest of the bytes that all its windows hold."""
    for batch in batches:
        rows = []
        for anchor, digest, before, data in zip(*(batch[c] for c in ("anchor", "digest", "before", "bytes")), strict=True):
            low = BEFORE - before
            for stretch in range(low // STRETCH, (low + len(data) - LENGTH) // STRETCH + 1):
                begin = stretch * STRETCH
                held = data[begin + STRETCH - 1 - low : begin + LENGTH - low]
                rows.append((anchor, digest, stretch, hashlib.blake2b(held, digest_size=16).digest()))
        yield pd.DataFrame(rows, columns=["anchor", "digest", "place", "held"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each window that begins in one of the cut's ``places``, which are stretches."""
    for batch in batches:
        rows = []
        for anchor, digest, before, data, places in zip(
            *(batch[c] for c in ("anchor", "digest", "before", "bytes", "places")), strict=True
        ):
            low = BEFORE - before
            for stretch in places:
                first, last = max(stretch * STRETCH, low), min((stretch + 1) * STRETCH, low + len(data) - LENGTH + 1)
                for begin in range(first, last):
                    window = data[begin - low : begin - low + LENGTH]
                    rows.append((anchor, digest, begin, hashlib.blake2b(window, digest_size=16).digest()))
        yield pd.DataFrame(rows, columns=["anchor", "digest", "place", "held"])


def _places_shared(held: DataFrame, write: Writer) -> DataFrame:
    """The ``places`` of each cut at which another cut of its anchor holds the same bytes."""
    # Both written, so that a string held by very many cuts can be split in the join.
    held = write(held, "repeat-held")
    key = ["anchor", "place", "held"]
    again = write(held.groupBy(*key).count().where("count > 1").select(*key), "repeat-held-again")
    return held.join(again, key).groupBy("anchor", "digest").agg(F.sort_array(F.collect_set("place")).alias("places"))


def _crowded_runs(cuts: DataFrame, write: Writer) -> DataFrame:
    """What ``_merge`` returns, for anchors with too many cuts for one task."""
    schema = "anchor long, digest binary, place int, held binary"
    whole = cuts.where((F.col("n") > 1) & (F.length("bytes") >= LENGTH))
    whole = whole.select("anchor", "digest", F.lit(0).alias("run_first"), (F.length("bytes") - LENGTH).alias("run_last"))
    long = cuts.where(F.length("bytes") >= LENGTH)
    likely = long.join(_places_shared(long.mapInPandas(_stretches, schema), write), ["anchor", "digest"])
    shared = _places_shared(likely.mapInPandas(_windows, schema), write)
    first = F.filter("places", lambda x, i: F.coalesce(F.get("places", i - 1) != x - 1, F.lit(True)))
    last = F.filter("places", lambda x, i: F.coalesce(F.get("places", i + 1) != x + 1, F.lit(True)))
    runs = shared.select("anchor", "digest", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run"))
    shift = F.col("before") - BEFORE
    single = cuts.where("n = 1").select("anchor", "digest", "before").join(runs, ["anchor", "digest"])
    return whole.union(single.select("anchor", "digest", F.col("run.first") + shift, F.col("run.last") + shift))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            data, kept, spans = text.encode(), [], []
            for run in sorted((r["begin"], r["end"]) for r in (runs if runs is not None else ())):
                if spans and run[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], run[1])
                else:
                    spans.append([*run])
            at = 0
            for begin, end in spans:
                kept.append(data[at:begin])
                at = end
            rest = b"".join([*kept, data[at:]])
            removed = [{"begin": b, "end": e} for b, e in spans]
            rows.append((doc_id, len(data), len(data) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), removed))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def _cuts_of(texts: DataFrame, write: Writer) -> DataFrame:
    """The cut around each place of an anchor that occurs more than once."""
    anchors = write(texts.mapInArrow(_anchors, "doc_id long, place int, anchor long"), "repeat-anchors")
    shared = write(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeat-shared")
    found = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor")).alias("found"))
    return texts.join(found, "doc_id").mapInPandas(
        _cut, "doc_id long, anchor long, first int, before int, bytes binary, digest binary"
    )


def _runs_of(cuts: DataFrame, write: Writer) -> DataFrame:
    """Runs of repeated windows in each distinct cut."""
    distinct = cuts.groupBy("anchor", "digest", "before").agg(F.first("bytes").alias("bytes"), F.count("*").alias("n"))
    distinct = write(distinct, "repeat-distinct-cuts")
    parts = 1 + distinct.count() // CUTS_PER_TASK
    # At most one anchor for each CROWDED of the cuts.
    crowded = F.broadcast(write(distinct.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"), "repeat-crowded"))
    runs = distinct.join(crowded, "anchor", "left_anti").groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInPandas(
        _merge, "anchor long, digest binary, run_first int, run_last int"
    )
    if not crowded.isEmpty():
        runs = runs.union(_crowded_runs(distinct.join(crowded, "anchor", "left_semi"), write))
    return runs


def _spans_of(texts: DataFrame, write: Writer) -> DataFrame:
    """The repeated intervals of each document that has any."""
    # Each table goes as soon as the next is written: together they are larger than the corpus.
    with passing_tables(texts.sparkSession) as passing:
        cuts = write(_cuts_of(texts, passing), "repeat-cuts")
    with passing_tables(texts.sparkSession) as passing:
        runs = write(_runs_of(cuts, passing), "repeat-runs")
    spans = cuts.drop("bytes").join(runs, ["anchor", "digest"]).select(
        "doc_id",
        F.struct((F.col("first") + F.col("run_first")).alias("begin"), (F.col("first") + F.col("run_last") + LENGTH).alias("end")).alias("run"),
    )
    return spans.groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 200-byte string that also begins anywhere else.

    Returns one row per row of ``docs``: ``doc_id``; ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed runs); ``kept_sha256`` of the bytes that remain; the ``removed`` spans in bytes. Texts
    are judged as they are given, and no string crosses into another document. Null and short
    texts lose nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    with passing_tables(docs.sparkSession) as passing:
        spans = written(_spans_of(texts, passing), "repeat-spans")
    return texts.join(spans, "doc_id", "left").mapInPandas(
        _remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "removed array<struct<begin: long, end: long>>",
    )


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the 200-byte strings that repeat anywhere among them."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
