"""The filtering stages on made-up rows with missing values, copies, a long text and clashing columns."""

from __future__ import annotations

import random

from omniscore.llm import exact_dedup, language_id, mixing, near_dedup


def test_filters_keep_columns_and_clean_documents(spark):
    rng = random.Random(4)
    english, german = "the of and to in is was for that with".split(), "der die und das ist nicht ein zu mit von".split()
    text = lambda words, n: " ".join(rng.choice(words) + rng.choice(["", "s", "er"]) for _ in range(n))
    texts = [text(english, 60) for _ in range(12)] + [text(german, 60) for _ in range(12)] + [text(english, 300_000)]
    rows = [(i, t, "en" if i < 12 else "de", "s", len(t), i, "l", "k") for i, t in enumerate(texts)]
    rows += [(100, texts[0], None, None, None, 1, "l", "k"), (101, None, "en", "s", 0, 2, "l", "k"), (102, " 12 !", "en", "s", 4, 3, "l", "k")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, language int, keep_id string, label string"
    docs = spark.createDataFrame(rows, schema)
    known = language_id.with_known_language(docs)
    assert known.schema == docs.schema and {r.doc_id for r in known.select("doc_id").collect()} == {*range(25), 100}
    single = exact_dedup.without_exact_copies(known)
    left = near_dedup.without_near_copies(single)
    assert left.columns == docs.columns and {r.doc_id for r in left.select("doc_id").collect()} == set(range(25))


def test_large_ids_beside_missing_ones(spark):
    big = (1 << 53) + 1
    rows = [(None, "a"), (big, "a"), (big + 2, "a"), (None, "b"), (None, "b"), (big + 4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    for keep, stays in (("min", big), ("max", big + 2)):
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs, keep).collect()}
        assert got == {
            *((i, stays, 3, i == stays) for i in (None, big, big + 2)), (None, None, 2, True), (big + 4, big + 4, 1, True)
        }


def test_mixing_with_a_clashing_column(spark):
    rows = [(i, f"text {i} " * 9, "en", "s", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, chosen_row long")
    kept = mixing.mixed(docs)
    assert kept.columns == docs.columns and 20 < kept.count() < 40
