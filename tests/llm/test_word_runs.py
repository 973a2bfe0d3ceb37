"""Periodic runs against a plain version, on texts made up for the test."""

from __future__ import annotations

import random
import re

from omniscore.llm.word_runs import periodic_runs


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        start = 0
        while start < n - p:
            end = start
            while end < n - p and words[end] == words[end + p]:
                end += 1
            if end - start >= max(p, 12 - p):
                found.setdefault((start, end + p), p)
            start = end + 1
    runs = sorted((s, p, e) for (s, e), p in found.items())
    dropped = {i for s, p, e in runs for i in range(s + p, e)}
    return n, [(s, e - s, p) for s, p, e in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(7)
    yield from [None, "", " \n ", "one", "a " * 11, "a " * 12, "\x0ba\x0cb\x85 " * 9, "a b " * 700 + "a", "x y z " * 5]
    for _ in range(300):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 30))]
        text = [rng.choice("abcd") for _ in range(rng.randrange(40))]
        text += part * rng.randrange(5) + part[: rng.randrange(30)] + [rng.choice("ab") for _ in range(rng.randrange(60))]
        yield rng.choice([" ", "\n", "  "]).join(text)
    long = [str(rng.randrange(300)) for _ in range(700)]
    yield " ".join(long * 3 + long[:100])
    yield " ".join(long * 3 + long[:100])


def test_runs_and_collapsed_texts(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, runs string, start int")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs.repartition(3)).collect()}
    for i, text in texts.items():
        assert got[i] == plain(text), (text or "")[:80]
    assert sum(len(r[1]) for r in got.values()) > 300


def test_no_rows_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 20), (1, "a " * 20), (1, "b")], "doc_id long, text string")
    assert sorted(len(r.runs) for r in periodic_runs(docs).collect()) == [0, 1, 1]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_uniform_text(spark):
    docs = spark.createDataFrame([(1, "a " * 400_000)], "doc_id long, text string")
    (row,) = periodic_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(0, 400_000, 1)] and row.collapsed == "a"
