"""Byte-pair encoding and decoding of whole texts, equal to that of a byte-level tokenizer.

A text is cut into pieces (words with the space before them, numbers, runs of signs). A piece
is encoded from left to right: the longest token that starts at a place is tried first, then
ever shorter ones, and the last token is taken back where none fits. A token fits behind
another when no merge would have joined the two across their border before both were whole,
which is looked up in a table of pairs. So each piece gets exactly the tokens that replaying
the merges would give, in time linear in its length.

An Aho-Corasick automaton over all tokens finds the longest one at every place in one pass. It
reads pieces and tokens backwards: the longest match that *ends* at a place of the reversed
piece *starts* there in the piece itself.

Decoding joins the bytes of all tokens, which lie in one block behind a table of offsets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from omniscore.llm.hashing import text_slices
from omniscore.llm.tables import read_table
from omniscore.llm.tokens import tokenizer_definition

CACHED_PIECES = 400_000  # per worker, some 80 MB
CACHED_PIECE_LETTERS = 40
CACHED_PAIRS = 500_000
PART_LETTERS = 1 << 20  # very long texts are cut up in parts of about this length

# English contractions, then letters, numbers or other signs with a space before them, and
# white space, whose last sign goes with the word behind it.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Alphabets whose characters are of the same kind in every version of Unicode. Texts with
# others are cut up by the tokenizer itself.
_SETTLED = regex.compile(r"[\x00-԰Ḁ-⁯぀-ヿ一-龥가-힣]*")
_WORD_END = regex.compile(r"\S(?=\s)")

_NEVER = 1 << 60  # a turn after all merges
_START = -1  # in place of a token before the first one


def _bytes_of_signs() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are written
    as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Found(dict):
    """Answers of ``find``, each looked for when first asked for.

    A full table starts anew. Keys longer than ``longest_key`` are not kept.
    """

    def __init__(self, find: Callable, most: int, longest_key: int = 2):
        super().__init__()
        self.find, self.most, self.longest_key = find, most, longest_key

    def __missing__(self, key):
        answer = self.find(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.most:
                self.clear()
            self[key] = answer
        return answer


class BytePairs:
    """Encoder and decoder for the byte-level byte-pair tokenizer of ``definition`` (JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, added = spec["model"], spec["added_tokens"]
        odd_flags = ["ignore_merges", "dropout", "continuing_subword_prefix", "end_of_word_suffix"]
        splitter = spec["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        if not plain or spec["normalizer"] or any(model.get(f) for f in odd_flags):
            raise ValueError("only plain byte-level byte-pair tokenizers are supported")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens must match exactly")
        self.cut_up = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_text = regex.compile("|".join(map(regex.escape, longest_first))) if added else None

        byte_of = _bytes_of_signs()
        spelling = {t: bytes(byte_of[c] for c in t) for t in model["vocab"] if t not in self.added}
        self._fill_merges(model, spelling)
        self._fill_matches({model["vocab"][t]: s for t, s in spelling.items()})
        self._fill_offsets({model["vocab"][t]: s for t, s in spelling.items()})
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.turn))]
        self.pairs = _Found(lambda pair: pair[0] == _START or self._border_holds(*pair), CACHED_PAIRS)
        self.pieces = _Found(self._encode_piece, CACHED_PIECES, CACHED_PIECE_LETTERS)

    def _fill_merges(self, model: dict, spelling: dict[str, bytes]) -> None:
        """For each token its two halves and the turn at which they merge (-1 for a single byte)."""
        ids = model["vocab"]
        size = max(*ids.values(), *self.added.values()) + 1
        self.turn, self.halves, self.merge_turn = [-1] * size, [(-1, -1)] * size, {}
        for turn, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if self.turn[whole] >= 0:
                raise ValueError("a token must come from one merge only")
            self.merge_turn[pair] = turn
            self.turn[whole], self.halves[whole] = turn, pair
        if any(self.turn[ids[t]] < 0 and len(s) > 1 for t, s in spelling.items()):
            raise ValueError("a token that no merge makes")

    def _fill_matches(self, tokens: dict[int, bytes]) -> None:
        """The automaton over reversed tokens, and each token's longest proper prefix among them."""
        usable = {}
        for token in sorted(tokens, key=self.turn.__getitem__):
            left, right = self.halves[token]
            # Some tokens can never result, as other merges always come first.
            whole = left < 0 or (left in usable and right in usable and self._border_holds(left, right, self.turn[token]))
            if whole:
                usable[token] = tokens[token].decode("latin-1")
        by_text = {s: t for t, s in usable.items()}
        self.length = [0] * len(self.turn)
        self.shorter = [-1] * len(self.turn)
        self.matches = ahocorasick.Automaton()
        for token, s in usable.items():
            self.length[token] = len(s)
            self.shorter[token] = next((by_text[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in by_text), -1)
            self.matches.add_word(s[::-1], token)
        self.matches.make_automaton()

    def _fill_offsets(self, tokens: dict[int, bytes]) -> None:
        tokens = tokens | {i: s.encode() for s, i in self.added.items()}
        all_bytes = [tokens.get(i, b"") for i in range(len(self.turn))]
        self.offsets = np.concatenate([[0], np.cumsum([len(b) for b in all_bytes])])
        self.block = np.frombuffer(b"".join(all_bytes), dtype=np.uint8)

    def _border_holds(self, left: int, right: int, before: int = _NEVER) -> bool:
        """True when no merge up to turn ``before`` joins the end of ``left`` to the start of
        ``right``.

        Merges are undone from the last to the first, so that each pair of parts that ever met
        at the border is looked at, together with the turns at which each part was used up.
        """
        left_until = right_until = before
        while True:
            turn = self.merge_turn.get((left, right), _NEVER)
            # Of equal merges the leftmost comes first.
            if turn < left_until and turn <= right_until:
                return False
            if self.turn[left] > self.turn[right]:
                left_until, left = self.turn[left], self.halves[left][1]
            elif self.turn[right] >= 0:
                right_until, right = self.turn[right], self.halves[right][0]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece, as little-endian 32-bit numbers."""
        raw = piece.encode().decode("latin-1")
        n, length, shorter, pairs = len(raw), self.length, self.shorter, self.pairs
        longest = [-1] * n
        for end, token in self.matches.iter(raw[::-1]):
            start = n - 1 - end
            if longest[start] < 0 or length[token] > length[longest[start]]:
                longest[start] = token
        token = longest[0]
        if length[token] == n:
            return self.packed[token]
        out = [_START]
        dead = bytearray(n + 1)  # places from which no way leads to the end
        place = 0
        while place < n:
            while token >= 0 and (dead[place + length[token]] or not pairs[out[-1], token]):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                place += length[token]
                token = longest[place] if place < n else -1
            else:
                dead[place] = 1
                last = out.pop()
                place -= length[last]
                token = shorter[last]
        return b"".join([self.packed[t] for t in out[1:]])

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts that end between two pieces."""
        start = 0
        while len(text) - start > PART_LETTERS:
            end = _WORD_END.search(text, start + PART_LETTERS)
            if not end:
                break
            yield text[start : end.end()]
            start = end.end()
        yield text[start:]

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        for part in self._parts(text):
            if _SETTLED.fullmatch(part):
                pieces = _PIECE.findall(part)
            else:
                pieces = [part[a:b] for _, (a, b) in self.cut_up(part)]
            yield b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers; an added token's text gives its id."""
        out, start = [], 0
        for found in self.added_text.finditer(text) if self.added_text else ():
            out += [*self._encode_plain(text[start : found.start()]), self.added[found.group()].to_bytes(4, "little")]
            start = found.end()
        out += self._encode_plain(text[start:] if start else text)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that are no UTF-8 become U+FFFD.

        Ids outside the vocabulary have no text.
        """
        tokens = np.frombuffer(ids, dtype="<u4")
        out = []
        for first in range(0, len(tokens), PART_LETTERS):
            some = tokens[first : first + PART_LETTERS]
            some = some[some < len(self.turn)]
            begins, lengths = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(lengths)
            total = int(ends[-1]) if len(ends) else 0
            out.append(self.block[np.arange(total) + np.repeat(begins - (ends - lengths), lengths)].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def _batches(definition: str, step: Callable) -> Callable:
    """``step`` on slices of a few megabytes of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _byte_pairs(definition)
        for batch in batches:
            for first, last, _, _ in text_slices(batch.column(1).cast(pa.large_binary()).view(pa.large_string())):
                yield step(pairs, batch.slice(first, last - first))

    return run


def _encoded(pairs: BytePairs, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = [pairs.encode(t or "") for t in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decoded(pairs: BytePairs, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [pairs.decode(i or b"") for i in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def _definition(tokenizer_path: str | None) -> str:
    return tokenizer_definition(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every text: token ids as little-endian 32-bit numbers.

    One row per row of ``docs``; repeated rows and null ids are encoded like others, and a null
    text counts as empty. No special tokens are added. ``tokenizer_path`` is the JSON file of a
    byte-level tokenizer, by default ``byte_bpe_50k.json`` in the folder of ``TOKENIZER_DIR``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_batches(_definition(tokenizer_path), _encoded), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` with the ``text`` they stand for; null ids give an empty text."""
    ids = encoded.select(F.col("doc_id").cast("long"), "ids")
    return ids.mapInArrow(_batches(_definition(tokenizer_path), _decoded), "doc_id long, ids binary, text string")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all ``documents`` and decode them again: number of tokens, and digests of the
    ids and of the decoded text, by which stored tokens can be checked."""
    tokens = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
