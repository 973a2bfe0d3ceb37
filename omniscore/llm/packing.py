"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt at random to partitions and, within one, taken in groups of a bounded
number of tokens. Each group is packed alone: whole sequences are cut off long documents,
the remainders are placed by first-fit decreasing, and the gaps that are left are filled by
cutting up the emptiest sequences. One sequence of a group may then still have room; it is
cut at powers of two, which need no padding.

First fit asks for the first sequence with enough room. A tournament tree over the
sequences' free room answers that in logarithmic time: each node holds the most room
below it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.tables import read_table
from omniscore.llm.tokens import CachedTokenizer, tokenizer_definition

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
GROUP_TOKENS = 4_000_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

Piece = tuple[int, int, int]  # document, first token, tokens


class FreeRoom:
    """Tournament tree over the free room of up to ``n`` sequences."""

    def __init__(self, n: int, room: int):
        self.leaves = 1 << max(n - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take_first(self, size: int) -> int:
        """Place ``size`` tokens in the first sequence with that much room; returns which."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        self.most[node] -= size
        placed = node - self.leaves
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return placed


def _fill_gaps(open_sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Cut up the emptiest sequences to fill the others; at most one keeps room."""
    load = lambda s: sum(p[2] for p in s)
    ordered = sorted(open_sequences, key=load, reverse=True)
    first, last = 0, len(ordered) - 1
    room = capacity - load(ordered[0]) if ordered else 0
    while first < last:
        if room == 0:
            first += 1
            room = capacity - load(ordered[first])
            continue
        doc, start, length = ordered[last].pop()
        moved = min(room, length)
        ordered[first].append((doc, start + length - moved, moved))
        room -= moved
        if moved < length:
            ordered[last].append((doc, start, length - moved))
        elif not ordered[last]:
            last -= 1
    return ordered[: last + 1]


def _cut_at_powers(sequence: list[Piece]) -> list[list[Piece]]:
    """The sequence as sequences whose lengths are its length's powers of two."""
    total = sum(p[2] for p in sequence)
    out, waiting = [], sequence[::-1]
    for power in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        own, need = [], power
        while need:
            doc, start, length = waiting.pop()
            taken = min(need, length)
            own.append((doc, start, taken))
            need -= taken
            if taken < length:
                waiting.append((doc, start + taken, length - taken))
        out.append(own)
    return out


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences of pieces ``(document, start, length)`` that hold every token once."""
    sequences, rest = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        sequences += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if whole < length:
            rest.append((length - whole, doc, whole))
    rest.sort(key=lambda r: (-r[0], r[1]))
    tree = FreeRoom(len(rest), capacity)
    open_sequences: list[list[Piece]] = [[] for _ in rest]
    for length, doc, start in rest:
        open_sequences[tree.take_first(length)].append((doc, start, length))
    filled = _fill_gaps([s for s in open_sequences if s], capacity)
    for s in filled:
        sequences += [s] if sum(p[2] for p in s) == capacity else _cut_at_powers(s)
    return sequences


def _pack_partition(definition: str, capacity: int, group_tokens: int) -> Callable:
    def rows(ids: list[int], tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(t) for t in tokens], capacity)
        out: list[tuple] = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for doc, start, length in sequence:
                crc = zlib.crc32(tokens[doc][start : start + length].tobytes())
                out.append((ids[doc], start, length, crc, len(tokens[doc]), number, offset))
                offset += length
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names), first + len(sequences)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachedTokenizer(definition)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids.append(doc_id.as_py())
                tokens.append(np.frombuffer(tokenizer.encode(text.as_py()) + end, dtype="<u4"))
                held += len(tokens[-1])
                if held >= group_tokens:
                    done, number = rows(ids, tokens, number)
                    yield done
                    ids, tokens, held = [], [], 0
        if ids:
            yield rows(ids, tokens, number)[0]

    return packed


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``; ``start`` and ``length`` within the document's ids;
    ``ids_crc32`` of the piece's ids as little-endian 32-bit numbers; ``doc_tokens``;
    ``sequence_id`` and the piece's ``offset`` in that sequence. A document's ids end with an
    end-of-document id, so a null or empty text is one token. A repeated row is packed again.
    Sequences are full but for a few per group, whose lengths are powers of two.
    """
    deal = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), deal.alias("deal"))
    # Sorted, so that a repeated task packs the same groups.
    rows = rows.repartition("deal").sortWithinPartitions("deal", "doc_id").drop("deal")
    definition = tokenizer_definition(tokenizer_path)
    return rows.mapInArrow(_pack_partition(definition, capacity, group_tokens), SCHEMA)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
