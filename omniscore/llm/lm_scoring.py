"""Scores of documents under a language model of the whole corpus, with stupid backoff.

The score of a word after another is the share of that pair among the pairs that begin alike;
if the pair occurs in no other document, it is 0.4 times the word's share of all words. Counts
leave out the document that is scored, so a text does not vouch for itself.

Documents are dealt into slices of a few megabytes. A slice asks once for each distinct word
and pair it holds, so a pair in every document is one row per slice. Requests are
partitioned by hash; each partition adds up its part of the count table and answers, and the
answers are joined to the slice's documents, exploded into words and pairs, and summed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.hashing import mix, shingle_hashes, text_slices, word_hashes
from omniscore.llm.tables import read_table

BACKOFF = 0.4
SLICE_BYTES = 8 << 20
PART_BYTES = 16 << 20
HASH_BYTES = 5  # of a hash within its part

_U = np.uint64


def _grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and pairs of each text: hashes, and the text that each belongs to."""
    words, pairs, word_rows, pair_rows = [], [], [], []
    for first, _, data, bounds in text_slices(pa.array(texts, pa.string())):
        w, own = word_hashes(data, bounds)
        counts = np.diff(own)
        rows = np.repeat(np.arange(first, first + len(counts)), counts)
        inside = rows[1:] == rows[:-1]
        words.append(w)
        word_rows.append(rows)
        pairs.append(mix(w[:-1] * _U(3) + w[1:])[inside])
        pair_rows.append(rows[1:][inside])
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (words, pairs, word_rows, pair_rows))


def _part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    return ((grams >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)


def _ask(parts: int) -> Callable:
    """A slice's distinct words and pairs with their counts, in the order of their hashes."""

    def ask(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        words, pairs, _, _ = _grams(docs["text"])
        grams, counts = np.unique(np.concatenate([words, pairs]).astype(_U), return_counts=True)
        part = _part_of(grams, parts)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        low = grams.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
        used = np.flatnonzero(np.diff(cuts))
        return pd.DataFrame(
            {
                "slice": key[0],
                "part": used,
                "grams": [low[cuts[p] : cuts[p + 1]].tobytes() for p in used],
                "counts": [counts[cuts[p] : cuts[p + 1]].astype("<i4").tobytes() for p in used],
            }
        )

    return ask


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one part over all slices and give each slice the totals it asked for."""
    low = np.frombuffer(b"".join(asked["grams"]), np.uint8).reshape(-1, HASH_BYTES)
    grams = np.zeros((len(low), 8), np.uint8)
    grams[:, :HASH_BYTES] = low
    _, at = np.unique(grams.view(_U).ravel(), return_inverse=True)
    counts = np.frombuffer(b"".join(asked["counts"]), "<i4")
    totals = np.bincount(at, weights=counts).astype("<i8")[at]
    cuts = np.cumsum([0, *(len(c) // 4 for c in asked["counts"])])
    return pd.DataFrame(
        {
            "slice": asked["slice"],
            "part": asked["part"],
            "totals": [totals[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
        }
    )


def _score(all_words: int) -> Callable:
    def own_counts(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """How often each gram occurs in its own document."""
        _, where, counts = np.unique(rows * n + at, return_inverse=True, return_counts=True)
        return counts[where]

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        words, pairs, word_rows, pair_rows = _grams(docs["text"])
        n_docs = len(docs)
        n_words = np.bincount(word_rows.astype(np.int64), minlength=n_docs)
        sums = np.zeros(n_docs)
        if len(words):
            grams = np.unique(np.concatenate([words, pairs]).astype(_U))
            totals = np.frombuffer(b"".join(answers.sort_values("part")["totals"]), "<i8")
            word_at, pair_at = np.searchsorted(grams, words), np.searchsorted(grams, pairs.astype(_U))
            word_rest = totals[word_at] - own_counts(word_rows, word_at, len(grams))
            others = np.maximum(all_words - n_words, 1)[word_rows]
            single = np.log(BACKOFF * np.maximum(word_rest, 0.5) / others)
            first = np.ones(len(words), bool)  # of its document: no word before it
            first[1:] = word_rows[1:] != word_rows[:-1]
            logs = single
            if len(pairs):
                pair_rest = totals[pair_at] - own_counts(pair_rows, pair_at, len(grams))
                before = word_rest[np.flatnonzero(~first) - 1]
                seen = np.log(np.maximum(pair_rest, 1) / np.maximum(before, 1))
                logs[~first] = np.where(pair_rest > 0, seen, single[~first])
            sums = np.bincount(word_rows, weights=logs, minlength=n_docs)
        return pd.DataFrame(
            {"doc_id": docs["doc_id"], "n_words": n_words, "log_score": sums, "mean_log_score": sums / np.maximum(n_words, 1)}
        )

    return score


def backoff_scores(docs: DataFrame, slice_bytes: int = SLICE_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document ``n_words``, the sum ``log_score`` of its words' log scores, and their mean.

    A first word, like a word after an unseen pair, has 0.4 times its share of all words; a word
    found nowhere else counts as half a word. Texts without words, null ones too, score 0.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices, parts = 1 + size // slice_bytes, 1 + size // part_bytes
    dealt = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    dealt = dealt.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    asked = dealt.groupBy("slice").applyInPandas(_ask(parts), "slice long, part long, grams binary, counts binary")
    # A word is in the counts once alone and, but for a document's last, once as a pair's first.
    all_words = docs.agg(F.sum(F.size(F.filter(F.split(text, r"[\t\n\x0b\f\r ]+"), lambda w: w != "")))).first()[0] or 0
    answers = asked.groupBy("part").applyInPandas(_answer, "slice long, part long, totals binary")
    return dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInPandas(
        _score(all_words), "doc_id long, n_words long, log_score double, mean_log_score double"
    )


def backoff_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a word-pair model of all ``documents``."""
    return backoff_scores(read_table(spark, tables_dir, "documents"))
