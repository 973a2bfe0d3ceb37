"""The Merkle manifest against a plain version, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from omniscore.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def tree(nodes):
    """The root, and for each node the digests beside its way up, with their side."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, merged = [], []
        for a in range(0, len(nodes), 3):
            run = nodes[a : a + 3]
            for k, members in enumerate(groups[a : a + 3]):
                for m in members:
                    paths[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
            upper.append(digest("".join(run)))
            merged.append(sum(groups[a : a + 3], []))
        nodes, groups = upper, merged
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r[3], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf(*r)) for r in by_source[s])
        trees[s] = (leaves, *tree([x[2] for x in leaves]))
    root, upper = tree([trees[s][1] for s in sources])
    return sorted(
        (str(i if known else None), str(s), place, d, trees[s][1], root, path + upper[n])
        for n, s in enumerate(sources)
        for place, ((known, i, d), path) in enumerate(zip(trees[s][0], trees[s][2]))
    )


def got(found):
    return sorted(
        (str(r.doc_id), str(r.source), r.place, r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.path])
        for r in found.collect()
    )


@pytest.mark.parametrize("n", [1, 4, 2500])
def test_manifest(spark, n):
    rng = random.Random(n)
    ids = [rng.randrange(-(1 << 62), 1 << 62) for _ in range(n // 2)] + rng.sample(range(3 * n), n - n // 2)
    sources = ["hot"] * 4 + ["", None, "é", "z", "\U0001f600", "one"]
    rows = [(i, rng.choice([None, "", "a\nb", "ß" * 9]), None, rng.choice(sources), i % 7, "x", "y") for i in ids]
    if n > 100:
        # A missing id, rows that share one, and a repeated row.
        rows += [(None, "t", "en", "hot", 1, "", ""), rows[-1], (rows[-1][0], "other", None, rows[-1][3], 5, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert got(merkle.manifest(docs)) == expected(rows)


def test_a_changed_document_leads_to_another_root(spark):
    rows = [(i, f"text {i}\n", None, "ab"[i % 2], i, "", "") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    text = F.when(F.col("doc_id") % 5 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    delivered = merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    found = merkle.manifest(docs, extra=delivered)
    verified = merkle.folded(F.col("extra"), F.col("path")) == F.col("root")
    same = {r.doc_id: r.verified for r in found.select("doc_id", verified.alias("verified")).collect()}
    assert same == {i: i % 5 != 0 for i in range(40)}


def test_no_documents(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
