"""Periodic runs of words: boilerplate and stuck generators repeat a stretch of text over and over.

A run is a stretch of words in which every word equals the one a fixed period later, at least
two periods and ``LEAST_WORDS`` words long, and that no neighbouring word extends.

Any run of period ``p`` holds two neighbouring places of the grid 0, p, 2p, ... So it is enough
to look at those pairs for every period, some n log n in all, and to ask how far the texts from
both places on agree. That is answered in constant time. Of every 13 suffixes only the 4 at the
places of a difference cover are sorted: any two places reach such suffixes within 12 steps, at
the same distance. These few words are compared one by one; the rest is the least common prefix
between two ranks of the sorted suffixes, from a table of minima over powers of two.

Texts are taken in slices of many at a time, parted by signs that occur once, so that all steps
are array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.hashing import text_slices
from omniscore.llm.tables import read_table

LEAST_WORDS = 12

# Every difference modulo 13 is one between two of these numbers.
COVER = np.array([0, 1, 3, 9])
WIDTH = 13

PAIRS_AT_ONCE = 1 << 19

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _distances() -> np.ndarray:
    """For two places modulo 13, the fewest steps after which both are in the cover."""
    place = np.arange(WIDTH)
    covered = np.isin((place[:, None] + place) % WIDTH, COVER)  # place, steps
    return np.argmax(covered[:, None, :] & covered[None, :, :], axis=2).astype(np.int64)


DISTANCE = _distances()
SLOT = np.zeros(WIDTH, dtype=np.int64)
SLOT[COVER] = np.arange(len(COVER))


class CommonPrefixes:
    """How far the texts from any two places of ``words`` agree; its last word must occur once."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // WIDTH + 2
        ends = np.arange(blocks * WIDTH + WIDTH - len(words)) + int(words.max()) + 1
        self.words = np.concatenate([words, ends]).astype(np.int32)
        self.places = (np.arange(blocks)[:, None] * WIDTH + COVER).ravel()
        names = self._sorted_names()
        order = np.argsort(names[-1])
        self.rank = names.pop().astype(np.int32)
        self.minima = self._minima(self._neighbours(order, names))

    def _sorted_names(self) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 13, 26, 52, ... words, until all differ."""
        # Two words make one key; the last key is compared first.
        pair = lambda k: self.words[self.places + k].astype(np.int64) << 32 | self.words[self.places + k + 1]
        keys = [self.words[self.places + WIDTH - 1].astype(np.int64)] + [pair(k) for k in range(WIDTH - 3, -1, -2)]
        order = np.lexsort(keys)
        differs = np.zeros(len(order), dtype=bool)
        for key in keys:
            differs[1:] |= key[order[1:]] != key[order[:-1]]
        names, step = [], len(COVER)
        while True:
            name = np.empty(len(order), dtype=np.int64)
            name[order] = np.cumsum(differs)
            names.append(name)
            if name[order[-1]] == len(order) - 1:
                return names
            key = name * (len(order) + 1)
            key[:-step] += name[step:] + 1
            order = np.argsort(key)
            differs[1:] = key[order[1:]] != key[order[:-1]]
            step *= 2

    def _neighbours(self, order: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sorted suffix with the next one, in words."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in reversed(range(len(names))):
            # A suffix that ends here has no equal, as its last word is one of a kind.
            inside = np.flatnonzero(np.maximum(a, b) < len(order))
            same = inside[names[k][a[inside]] == names[k][b[inside]]]
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        blocks = (a - order[:-1]) // len(COVER)
        known = blocks * WIDTH
        return known + self._agree(self.places[order[:-1]] + known, self.places[order[1:]] + known, np.full(len(a), WIDTH))

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Minima of 1, 2, 4, ... values from each place on."""
        tables = [values.astype(np.int32)]
        while len(tables[-1]) > 1 << (len(tables) - 1):
            half = 1 << (len(tables) - 1)
            tables.append(np.minimum(tables[-1][:-half], tables[-1][half:]))
        return tables

    def _agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, up to ``most`` (13 at the most)."""
        out = np.zeros(len(a), dtype=np.int64)
        left = np.flatnonzero(most > 0)
        for k in range(WIDTH):
            left = left[self.words[a[left] + k] == self.words[b[left] + k]]
            out[left] += 1
            left = left[most[left] > k + 1]
            if not len(left):
                break
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = DISTANCE[a % WIDTH, b % WIDTH]
        out = self._agree(a, b, steps)
        far = np.flatnonzero(out == steps)
        a, b = a[far] + steps[far], b[far] + steps[far]
        ra, rb = (self.rank[p // WIDTH * len(COVER) + SLOT[p % WIDTH]] for p in (a, b))
        low, high = np.minimum(ra, rb), np.maximum(ra, rb)
        power = np.frexp(high - low)[1] - 1
        for k in np.unique(power):
            own = np.flatnonzero(power == k)
            table = self.minima[k]
            out[far[own]] += np.minimum(table[low[own]], table[high[own] - (1 << int(k))])
        return out


def _grid_pairs(reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of neighbouring grid places for each period p below ``len(reach)``, up to
    ``reach[p]``: the first place and the period."""
    periods = np.arange(1, len(reach))
    bounds = np.concatenate([[0], np.cumsum(np.maximum((reach[1:] - 1) // periods, 0))])
    for start in range(0, int(bounds[-1]), PAIRS_AT_ONCE):
        end = min(start + PAIRS_AT_ONCE, int(bounds[-1]))
        first = np.searchsorted(bounds, start, side="right") - 1
        last = np.searchsorted(bounds, end, side="left")
        own = np.clip(bounds[first : last + 1], start, end)
        period = np.repeat(periods[first:last], np.diff(own))
        number = np.arange(start, end) - np.repeat(bounds[first:last], np.diff(own))
        yield number * period, period


def find_runs(words: np.ndarray, reach: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, end and smallest period of every run, as rows sorted by start and period.

    Runs of period p are looked for in the first ``reach[p]`` words.
    """
    agree = CommonPrefixes(words)
    found = []
    for at, period in _grid_pairs(reach):
        same = words[at] == words[at + period]
        at, period = at[same], period[same]
        # ``matched`` words equal the one a period later; a run needs so many in a row.
        matched, needed = agree(at, at + period), np.maximum(period, least - period)
        latest = np.minimum(at + matched - needed, at)
        possible = latest >= 0
        at, period, matched, latest = at[possible], period[possible], matched[possible], latest[possible]
        runs = agree(latest, latest + period) >= at - latest
        at, period, matched = at[runs], period[runs], matched[runs]
        # The first grid place of a run stands for it.
        back = np.maximum(at - period, 0)
        first = (at < period) | (agree(back, back + period) < period)
        at, period, matched = at[first], period[first], matched[first]
        most = np.minimum(period - 1, at)
        before = np.zeros(len(at), dtype=np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = before + (1 << bit)
            start = at - np.minimum(longer, at)
            before = np.where((longer <= most) & (agree(start, start + period) >= longer), longer, before)
        found.append(np.stack([at - before, at + matched + period, period], axis=1))
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    # A stretch with period p has period 2p, 3p, ... too.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a slice of texts, and each text's bounds in them."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    begins[starts] = inside[starts]  # words end with their text
    letters = np.concatenate([[0], np.cumsum(inside)])
    places = np.flatnonzero(begins)
    offsets = np.append(letters[places], letters[-1]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.binary(), len(places), buffers), np.searchsorted(places, bounds)


def _slice_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and text without the repeats, for each text of a slice."""
    words, bounds = _words(data, bounds)
    counts = np.diff(bounds)
    # Longest texts first: long periods then concern only the first words.
    order = np.argsort(-counts, kind="stable")
    starts = np.concatenate([[0], np.cumsum(counts[order] + 1)])  # one more for the sign between
    codes = np.empty(starts[-1], dtype=np.int64)
    own = np.arange(len(words)) + np.repeat(_moved(order, starts) - bounds[:-1], counts)
    codes[own] = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    codes[starts[1:] - 1] = len(words) + np.arange(len(counts))
    longest = int(counts.max(initial=0))
    shortest = np.maximum(2 * np.arange(longest // 2 + 1), LEAST_WORDS)
    reach = starts[np.searchsorted(-counts[order], -shortest, side="right")]
    runs = find_runs(codes, reach) if reach.any() else np.empty((0, 3), dtype=np.int64)

    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = (np.cumsum(change) == 0)[own]
    kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds].astype(np.int32)
    lists = pa.ListArray.from_arrays(kept_bounds, words.filter(pa.array(kept)))
    collapsed = pc.binary_join(lists, b" ").cast(pa.string())

    text = order[np.searchsorted(starts, runs[:, 0], side="right") - 1]
    in_text = np.argsort(text, kind="stable")
    runs, text = runs[in_text], text[in_text]
    columns = [runs[:, 0] - _moved(order, starts)[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    run_bounds = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
    return pa.array(counts, pa.int64()), pa.ListArray.from_arrays(run_bounds, structs), collapsed


def _moved(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each text starts once the texts lie in ``order``."""
    out = np.empty(len(order), dtype=np.int64)
    out[order] = starts[:-1]
    return out


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, bounds in text_slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [ids[first:last], *_slice_runs(data, bounds)], ["doc_id", "n_words", "runs", "collapsed"]
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, all ``runs`` by start and period, and
    the ``collapsed`` text, in which each run is cut down to its first period.

    Words are separated by ASCII white space and must match exactly; in the collapsed text one
    space parts them. A null text has no words. Starts count words from 0. Repeated rows and
    null ids are treated like others. A text takes some 200 bytes of memory a word.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_runs_of_batches, SCHEMA)


def periodic_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic runs of all ``documents``."""
    return periodic_runs(read_table(spark, tables_dir, "documents"))
