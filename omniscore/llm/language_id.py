"""Language identification per word, for texts that may mix languages.

Every word gets a score per language from its letter triples. The scripts of its letters
narrow the candidates: a language competes only for words in scripts that its training
texts use. A Viterbi pass over the words, with a penalty for switching language, then labels
spans; the text's language is the one with most words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.hashing import text_slices
from omniscore.llm.tables import read_table

TRIPLES = 1 << 16
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"
# Scripts by the words for them in the names of their letters. All other letters share one more.
SCRIPTS = {
    "latin": ["LATIN"],
    "greek": ["GREEK"],
    "cyrillic": ["CYRILLIC"],
    "hebrew and armenian": ["HEBREW", "ARMENIAN"],
    "arabic": ["ARABIC"],
    "brahmic": ["DEVANAGARI", "BENGALI", "GURMUKHI", "GUJARATI", "ORIYA", "TAMIL", "TELUGU", "KANNADA", "MALAYALAM"]
    + ["SINHALA", "THAI", "LAO", "TIBETAN", "MYANMAR", "KHMER"],
    "kana": ["HIRAGANA", "KATAKANA", "KATAKANA-HIRAGANA"],
    "han": ["CJK"],
    "hangul": ["HANGUL"],
    "other": [],
}
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:33] = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the bit of its script, or 0 if it is no letter."""
    bit_of = {word: 1 << k for k, words in enumerate(SCRIPTS.values()) for word in words}
    other = 1 << list(SCRIPTS).index("other")
    bits = np.zeros(sys.maxunicode + 1, np.uint16)
    for point in range(len(bits)):
        if unicodedata.category(chr(point))[0] == "L":
            name = unicodedata.name(chr(point), "").split()
            bits[point] = next((bit_of[word] for word in name if word in bit_of), other)
    return bits


def script_bits(data: np.ndarray) -> np.ndarray:
    """The script of each letter of a UTF-8 buffer, at its first byte; 0 at all other bytes."""
    letters = _letters()
    bits = np.where(np.arange(256) < 128, letters[:256], 0).astype(np.uint16)[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        first = data[at].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x7F >> size)
        for k in (1, 2, 3):
            longer = size > k
            after = data[np.minimum(at[longer] + k, len(data) - 1)]
            point[longer] = point[longer] << 6 | (after & 0x3F)
        bits[at] = letters[np.minimum(point, sys.maxunicode)]
    return bits


def _word_triples(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket for each byte with its neighbours, the starts of words, and rows' bounds in them."""
    folded = _FOLD[data]
    around = np.full(len(data) + 2, 32, np.uint32)
    around[1:-1] = folded
    code = (around[:-2] * np.uint32(0x01000193) ^ around[1:-1]) * np.uint32(0x01000193) ^ around[2:]
    code *= np.uint32(0x9E3779B1)
    code >>= np.uint32(16)
    begins = folded != 32
    first_of_row = np.zeros(len(data) + 1, bool)
    first_of_row[bounds] = True
    begins[1:] &= (folded[:-1] == 32) | first_of_row[1:-1]
    starts = np.flatnonzero(begins)
    return code, starts, np.searchsorted(starts, bounds)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # triple bucket x language, log-likelihoods about their mean
    scripts: np.ndarray  # bits of the scripts that each language uses


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows with a language.

    Each task adds up its own counts, so what reaches the driver is one number per language
    and triple bucket, whatever the number of rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, last, data, bounds in text_slices(batch.column("text")):
                code, _, _ = _word_triples(data, bounds)
                bits_of = script_bits(data)
                rows = np.repeat(np.arange(first, last), np.diff(bounds))
                for lang in set(langs[first:last]):
                    own = (langs == lang)[rows]
                    at = totals.setdefault(lang, np.zeros(TRIPLES + len(SCRIPTS), np.int64))
                    at[:TRIPLES] += np.bincount(code[own], minlength=TRIPLES)
                    bits = np.bincount(bits_of[own], minlength=1 << len(SCRIPTS))
                    at[TRIPLES:] += [bits[1 << k] for k in range(len(SCRIPTS))]
        for lang, at in totals.items():
            used = np.flatnonzero(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(at[used])], ["lang", "feature", "n"]
            )

    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((TRIPLES + len(SCRIPTS), len(languages)))
    table[found["feature"], [languages.index(x) for x in found["lang"]]] = found["n"]
    triples = table[:TRIPLES] + 0.5
    scores = np.log(triples / triples.sum(axis=0))
    if languages:
        scores -= scores.mean(axis=1, keepdims=True)
    letters = table[TRIPLES:]
    used = letters >= 0.001 * np.maximum(letters.sum(axis=0), 1)
    scripts = (used * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint16)
    return LanguageModel(languages, scores.astype(np.float32), scripts)


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on each row's best path; all rows advance together."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    stay = np.empty(scores.shape, bool)
    before = np.empty(len(scores), np.int16)  # best language up to the word before
    for t, n in enumerate(active):
        now, at = value[:n], begin[:n] + t
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top] - penalty
        stays = now >= switched[:, None]
        stay[at], before[at] = stays, top
        value[:n] = np.where(stays, now, switched[:, None]) + scores[at]
    label = np.empty(len(scores), np.int16)
    state = value.argmax(axis=1).astype(np.int16) if len(order) else np.empty(0, np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        label[at] = state[:n]
        state[:n] = np.where(stay[at, state[:n]], state[:n], before[at])
    return label


def _spans(languages: list[str], labels: np.ndarray) -> list[dict]:
    if not len(labels):
        return []
    ends = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [
        {"lang": languages[labels[a]], "first_word": a, "words": b - a} for a, b in zip(ends[:-1], ends[1:], strict=True)
    ]


def _label(model: LanguageModel, penalty: float) -> Callable[[pa.Array], Iterator[tuple[str, float, np.ndarray]]]:
    """A function that yields each text's language, its share, and the language number of each word."""
    nothing = np.empty(0, np.int16)

    def label(texts: pa.Array) -> Iterator[tuple[str, float, np.ndarray]]:
        for first, last, data, bounds in text_slices(texts):
            if len(data) == 0 or not model.languages:
                yield from [(UNDETERMINED, 0.0, nothing)] * (last - first)
                continue
            code, starts, own = _word_triples(data, bounds)
            n = len(model.languages)
            if len(starts):
                scores = np.stack([np.add.reduceat(model.scores[:, k][code], starts) for k in range(n)], axis=1)
                scripts = np.bitwise_or.reduceat(script_bits(data), starts)
                possible = (scripts[:, None] & ~model.scripts[None, :]) == 0
                possible |= ~possible.any(axis=1, keepdims=True)
                scores[~possible] = -1e4
                scores[scripts == 0] = 0
                labels = best_path(scores, own, penalty)
            for row in range(last - first):
                a, b = own[row], own[row + 1]
                lettered = labels[a:b][scripts[a:b] > 0] if b > a else ()
                if not len(lettered):
                    yield UNDETERMINED, 0.0, nothing
                    continue
                words = np.bincount(lettered, minlength=n)
                yield model.languages[words.argmax()], float(words.max() / words.sum()), labels[a:b]

    return label


SPANS = "array<struct<lang: string, first_word: int, words: int>>"


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with the struct ``language``: ``lang``, ``score`` (the share of the lettered words
    in that language) and the labelled ``spans``, counted in words.

    A text that is null, empty or without letters is ``und`` with score 0 and no spans. So is
    every text when nothing was learned.
    """
    label = _label(model, penalty)

    @F.pandas_udf(f"lang string, score double, spans {SPANS}")
    def language(texts: pd.Series) -> pd.DataFrame:
        found = [(lang, score, _spans(model.languages, own)) for lang, score, own in label(pa.array(texts, pa.string()))]
        return pd.DataFrame(found, columns=["lang", "score", "spans"])

    return docs.withColumn("language", language(F.col("text")))


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts whose language cannot be told, learned from their ``lang``.

    When no row has a ``lang``, only texts that are null or have no letter go.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    label = _label(model, SWITCH_PENALTY)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([lang != UNDETERMINED for lang, _, _ in label(pa.array(texts, pa.string()))], dtype=bool)

    return docs.where(known("text"))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    The third held out, by the CRC-32 of the id, shows the accuracy on unseen texts.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.spans"
    )
