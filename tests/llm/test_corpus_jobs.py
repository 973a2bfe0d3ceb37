"""The corpus jobs on small made-up rows, against plain versions or exact round trips."""

from __future__ import annotations

import math
import pathlib
import random
import re
import textwrap
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from omniscore.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    license_scan,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    repeats,
    resampling,
)
from omniscore.llm.tokens import CachedTokenizer, tokenizer_definition
from omniscore.sinks.snapshot import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, component string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, copies, near copies, shared passages, a long one."""
    rng = random.Random(3)
    base = [words(rng, n) for n in (300, 300, 80, 12, 4, 1, 9000)]
    near = base[0].split()
    near[150] = "changed"
    passage = words(rng, 70)
    mixed = [f"{words(rng, 40)} {passage} é {words(rng, 30)}" for _ in range(3)]
    out = [*base, base[0], base[0], " ".join(near), None, None, "", " \n\t ", "x" * 700, "ß" * 150, *mixed, base[4]]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like those that the jobs use themselves."""
    rows = [(i, t, None, "s", None, "extra", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    for keep, pick in (("min", min), ("max", max)):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs, keep).collect()}
        assert got == {i: (pick(g), len(g), i == pick(g)) for g in groups.values() for i in g}
    left = exact_dedup.without_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_exact_copies_with_missing_and_repeated_ids(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c"), (3, "d"), (3, "d")]
    left = exact_dedup.without_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter((r.doc_id, r.text) for r in left.collect())
    assert got == {(1, "a"): 1, (2, "b"): 1, (None, "c"): 1, (3, "d"): 2}


def test_repeats_take_little_memory_in_a_task():
    rng = np.random.default_rng(3)
    texts = pa.array(["".join(map(chr, rng.integers(97, 123, 4000))) for _ in range(1000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), texts], ["doc_id", "text"])
    cuts = [rng.integers(97, 123, repeats.WIDTH, np.uint8).tobytes() for _ in range(5000)]
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in repeats._anchors(iter([batch]))) > 1000
        assert tracemalloc.get_traced_memory()[1] < 100e6
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        repeated = repeats.repeated_windows([*cuts, cuts[0]], np.full(5001, repeats.BEFORE), np.zeros(5001, np.int64))
        assert repeated[0].all() and repeated[-1].all() and not repeated[1:-1].any()
        assert tracemalloc.get_traced_memory()[1] - before < 10e6
    finally:
        tracemalloc.stop()


def check_repeats(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[s : s + 200] for b in data.values() for s in range(len(b) - 199))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                gone[s : s + 200] = True
        assert (got[i].n_bytes, got[i].n_removed) == (len(b), int(gone.sum()))
        assert got[i].n_spans == int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return sum(r.n_removed for r in got.values())


def test_repeated_strings(docs, texts):
    check_repeats(docs, texts)


def left_on_disk(job, docs, prefix, n):
    """Shuffle files and tables named ``prefix`` that ``job`` leaves before its result is read; ``n`` are expected."""
    spark = docs.sparkSession
    root = pathlib.Path(checkpoint_root(spark).removeprefix("file:")) / "omniscore"
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    blocks = [pathlib.Path(str(d)) for d in env.blockManager().diskBlockManager().localDirs()]
    left = lambda: {f for d in blocks for f in d.rglob("shuffle_*.data")} | set(root.glob(f"{prefix}-*/*"))
    before = left()
    job(docs)
    for _ in range(100):  # shuffle files are removed in the background
        new = left() - before
        if len(new) == n:
            break
        time.sleep(0.1)
    return sorted(f.parent.name for f in new)


def test_repeats_leave_only_their_spans_on_disk(docs):
    """Tables of cuts are larger than the corpus; they and what was shuffled for them go with their step."""
    assert left_on_disk(repeats.remove_repeats, docs, "repeat", 1) == ["repeat-spans"]


def test_near_copies_leave_only_groups_and_signatures_on_disk(docs):
    assert left_on_disk(near_dedup.near_duplicates, docs, "near", 2) == ["near-groups", "near-signatures"]


def test_phrase_in_many_surroundings(spark, monkeypatch):
    """Phrases (made up) of 60 to 230 bytes, each in many texts that differ around it."""
    rng = random.Random(8)
    phrases = ["".join(rng.choices("abcdefgh ", k=n)) for n in (60, 150, 195, 203, 230)]
    around = lambda: "".join(rng.choices("ijklmnop ", k=rng.choice((0, 3, 90, 300))))
    texts = dict(enumerate(f"{around()}{p}{around()}" for p in phrases for _ in range(40)))
    merge = repeats._merge

    def merge_few(cuts):
        if cuts["anchor"].value_counts().max() > 10:
            raise ValueError("too many cuts of one anchor in a task")
        return merge(cuts)

    monkeypatch.setattr(repeats, "CROWDED", 10, raising=False)
    monkeypatch.setattr(repeats, "_merge", merge_few)
    assert check_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts) > 0


def test_packing_holds_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    pieces = packing.pack_documents(docs, group_tokens=6000).toPandas()
    for i, own in pieces.groupby("doc_id"):
        at = 0
        for p in own.sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids[i])
            assert p.ids_crc32 == zlib.crc32(np.array(ids[i][at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids[i])
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() & (own.length.sum() - 1) == 0 and own.length.sum() <= 4096


@pytest.mark.parametrize("text", ["", "It's DON'T ½ 123 _x_ ''", "İstanbul Σας é", "a<|endoftext|>b", "ª “q”   x"])
def test_cached_tokenizer_equals_tokenizer(text):
    cached = CachedTokenizer(tokenizer_definition())
    want = cached.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(cached.encode(text), "<u4").tolist() == want


def shingles(text):
    w = (text or "").split()
    return Counter(tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))) if w else Counter()


def near_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            common, both = sum((sets[a] & sets[b]).values()), sum((sets[a] | sets[b]).values())
            if both and common >= 0.8 * both:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def test_near_copies(docs, texts):
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == near_components(texts)


def test_near_copies_with_missing_and_repeated_ids(spark):
    rng = random.Random(6)
    one, two, three, four = (words(rng, 60) for _ in range(4))
    rows = [(None, one), (5, one), (6, f"{one} more"), (6, two), (None, three), (None, f"{three} more"), (7, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(None, 5): 1, (5, 5): 1, (6, 5): 1, (6, 6): 1, (None, None): 2, (7, 7): 1}
    left = [(r.doc_id, r.text) for r in near_dedup.without_near_copies(docs).collect()]
    assert len(left) == 4 and {(5, one), (6, two), (7, four)} < set(left)


def test_mixture_can_choose_rows_without_an_id(spark):
    rows = [(None, f"text {i}", "en", "s") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert mixing.mixed(docs, share=0.5).count() == 10


def test_altered_copies_just_below_the_threshold(spark, monkeypatch):
    """Most copies of a text (made up) are too far from each other for a link; a few are not."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = {}
    for i in range(90):
        own = list(base)
        for at in rng.sample(range(150), 1 if i % 30 == 7 else 5):
            own[at] = f"v{rng.randrange(10**6)}"
        texts[i] = " ".join(own)
    asked = []
    by_rare = near_dedup._sharing_rare_shingles
    monkeypatch.setattr(near_dedup, "_sharing_rare_shingles", lambda *a: asked.append(by_rare(*a)) or asked[-1])
    found = near_dedup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    want = near_components(texts)
    assert {r.doc_id: r.component_id for r in found.collect()} == want
    assert 1 < len(set(want.values())) < 90
    assert asked and asked[0].count() < 90 * 89 / 8


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = rng.integers(1, 9, 3000), rng.integers(1, 9, 3000)
    rows = np.repeat([0, 1], 3000)
    places = near_dedup.signatures(np.tile(items, 2), np.concatenate([a, b]), rows, 2)
    assert (places[0] == places[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.2)


def test_languages_and_mixed_text(spark):
    # Made-up sentences.
    en, el = "the cat and the dog went over there with them ", "η γάτα και ο σκύλος πήγαν εκεί μαζί τους "
    de = "der hund und die katze gehen nicht über die straße "
    learned = spark.createDataFrame([(en * 5, "en"), (de * 5, "de"), (el * 5, "el"), ("x", None)], "text string, lang string")
    model = language_id.train(learned)
    asked = [(0, en), (1, de), (2, el), (3, None), (4, "12 !"), (5, en * 3 + de * 3), (6, "")]
    found = language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model)
    got = {r.doc_id: r.language for r in found.collect()}
    assert [got[i].lang for i in (0, 1, 2, 3, 4, 6)] == ["en", "de", "el", "und", "und", "und"]
    assert [s.lang for s in got[5].spans] == ["en", "de"]


def test_every_letter_counts(spark):
    # Made-up strings of letters.
    learned = {"dv": "ދިވެހި ބަހުން ލިޔުން ", "syr": "ܠܫܢܐ ܣܘܪܝܝܐ ܟܬܒܐ ", "ff": "𞤆𞤵𞤤𞤢𞤪 𞤀𞤣𞤤𞤢𞤥 ", "zgh": "ⵜⴰⵎⴰⵣⵉⵖⵜ ⴰⵡⴰⵍ ", "en": "the cat and the dog "}
    model = language_id.train(spark.createDataFrame([(t * 5, k) for k, t in learned.items()], "text string, lang string"))
    no_letters = {"signs": "× ÷ 12 — “ ” 。", "marks": "\u0301 \u20ac"}
    asked = spark.createDataFrame([*learned.items(), *no_letters.items(), ("wide", "ＴＨＥ ＣＡＴ")], "doc_id string, text string")
    got = {r.doc_id: r.language.lang for r in language_id.identify(asked, model).collect()}
    assert got.pop("wide") == "en"
    assert got == {k: k for k in learned} | dict.fromkeys(no_letters, "und")


def test_unlabelled_table_keeps_its_texts(spark):
    rows = [(1, "the cat", None), (2, "ދިވެހި", None), (3, None, None), (4, "", None), (5, "12 — !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.with_known_language(docs).collect()} == {1, 2}


def test_budget_goes_to_siblings_first():
    sizes = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert mixing.share_out(sizes, {}, 100.0) == {("a", "x"): 10.0, ("a", "y"): 40.0, ("b", "x"): 50.0}
    assert sum(mixing.share_out(sizes, {}, 1000.0).values()) == 210.0


def test_mixture_takes_prefixes_of_epochs(spark):
    rows = [(i, 10, "d", "en", "small" if i < 10 else "large") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens long, domain string, lang string, source string")
    got = mixing.mix_sources(docs, {}, share=0.1, epochs=2).toPandas()
    assert got.groupby("source").tokens.sum().to_dict() == {"small": 200, "large": 300}
    assert got[got.source == "small"].groupby("doc_id").epoch.apply(sorted).tolist() == [[0, 1]] * 10
    assert not got.duplicated(["doc_id", "epoch"]).any()


def test_near_embeddings(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(60, 8))
    v[1], v[2], v[3] = v[0], v[0] * 3, v[0] + 0.02
    rows = [(i, x.tolist(), i % 2 if i > 3 else 0) for i, x in enumerate(v)]
    rows += [(60, None, 0), (61, [0.0] * 8, 0), (62, [float("nan")] * 8, 0), (63, v[0].tolist(), None), (64, [None, 1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_embeddings(vectors).collect()}
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:60]])
    links = ((unit @ unit.T >= 0.98) & (labels[:, None] == labels)).sum(axis=1) - 1
    assert [got[i].n_links for i in range(60)] == links.tolist()
    assert [got[i].component_id for i in range(4)] == [0] * 4
    assert all(got[i].n_links == 0 and got[i].kept for i in range(60, 65))


def test_near_embeddings_of_a_rare_length(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SAMPLE", 3)
    rng = np.random.default_rng(4)
    rows = [(i, x.tolist(), 0) for i, x in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300, [1.0, 2.0, 3.0], 0), (301, [1.0, 2.0, 3.01], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_embeddings(vectors).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in (300, 301)] == [(1, 300), (1, 300)]


def test_license_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "the mit of text", None, "", "Licensed under CC-BY-NC 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.license_notices(docs).collect()}
    assert got == {(0, "MIT"), (4, "CC-BY-NC-4.0")}


def test_license_lines(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "All rights reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    docs = spark.createDataFrame([(x, f"Some text.\n{x}\nMore text.") for x in lines], "doc_id string, text string")
    assert {r.doc_id: r.license for r in license_scan.license_notices(docs).collect()} == lines


def test_license_notices_within_other_text(spark):
    """Made-up source headers and prose around notices."""
    full = {name: text for name, text in license_scan.TEMPLATES if len(text) > 200}
    wrapped = {name: textwrap.wrap(text, 60) for name, text in full.items()}
    texts = {
        "star": ("MIT", "\n".join(["/*", " * Copyright 2020 Some One", " *", *(f" * {x}" for x in wrapped["MIT"]), " *", " * More.", " */"])),
        "hash": ("GPL-3.0", "\n".join(["# A tool for things", "#", *(f"# {x}" for x in wrapped["GPL-3.0"]), "#", "# It has no warranty at all.", "import os"])),
        "line": ("MIT", "This is a small tool for lists. Released under the MIT License. Please send word of any errors."),
        "like": ("CC-BY-SA-4.0", f"Notes. {dict(license_scan.TEMPLATES)['CC-BY-SA-4.0']} More notes."),
    }
    docs = spark.createDataFrame([(k, text) for k, (_, text) in texts.items()], "doc_id string, text string")
    got = license_scan.license_notices(docs).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((k, name) for k, (name, _) in texts.items())
    assert {r.doc_id: r.passage for r in got}["line"] == "Released under the MIT License."


def test_backoff_scores(docs, texts):
    own = {i: re.findall(r"[^\t\n\x0b\f\r ]+", t or "") for i, t in texts.items()}
    single, pairs = Counter(), Counter()
    for w in own.values():
        single.update(w)
        pairs.update(zip(w, w[1:]))
    total = sum(single.values())
    got = {r.doc_id: r.log_score for r in lm_scoring.backoff_scores(docs, 5000, 7000).collect()}
    for i, w in own.items():
        mine, mine_pairs, score = Counter(w), Counter(zip(w, w[1:])), 0.0
        for k, x in enumerate(w):
            pair = (w[k - 1], x) if k else None
            rest = pairs[pair] - mine_pairs[pair] if k else 0
            if rest:
                score += math.log(rest / (single[w[k - 1]] - mine[w[k - 1]]))
            else:
                score += math.log(0.4 * max(single[x] - mine[x], 0.5) / (total - len(w)))
        assert got[i] == pytest.approx(score)


def test_resampling_prefers_the_target(spark):
    rows = [(i, ("good fine kind " if i % 2 else "bad dull mean ") * 10) for i in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(docs, docs.where("doc_id in (1, 3, 5, 7)"), share=0.4).toPandas()
    assert len(got) == 202 and got.kept.sum() == 81
    assert (got[got.kept].doc_id % 2 == 1).all()


def test_importance_is_the_likelihood_ratio_of_two_models(spark):
    rng = random.Random(8)
    texts = {i: words(rng, rng.choice([1, 2, 30, 200]), 30) for i in range(40)} | {40: None, 41: "", 42: "w1 w2 " * 50_000}
    targets = [i for i in texts if i % 3 == 0]

    def features(text):
        own = (text or "").split()
        # A text of one word has that word as its only pair too.
        return [(w,) for w in own] + (list(zip(own, own[1:], strict=False)) or [(w, None) for w in own])

    whole = Counter(f for t in texts.values() for f in features(t))
    target = Counter(f for i in targets for f in features(texts[i]))
    n, n_target, prior = sum(whole.values()), sum(target.values()), resampling.PRIOR
    log_ratio = {f: np.log((target[f] + prior * c / n) / (n_target + prior) * n / c) for f, c in whole.items()}

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    ratio = resampling.feature_ratio(docs, docs.where("doc_id % 3 = 0"))
    got = {r.doc_id: r.log_weight for r in resampling.importance(docs, ratio).collect()}
    # Features rarely share one of the 65,536 buckets, so nearly all weights are those of the plain models.
    close = [got[i] == pytest.approx(sum(log_ratio[f] for f in features(t)), abs=0.05, rel=0.01) for i, t in texts.items()]
    assert sum(close) >= 0.85 * len(texts) and got[40] == got[41] == 0


def test_mark_largest_closes_in(spark):
    table = spark.range(5000).selectExpr("id AS doc_id", "CAST(id % 700 AS double) AS score")
    kept = resampling.mark_largest(table, "score", 1234, together=50).toPandas()
    want = kept.sort_values(["score", "doc_id"], ascending=[False, True]).doc_id[:1234]
    assert set(kept[kept.kept].doc_id) == set(want) and len(kept) == 5000


@pytest.mark.parametrize(
    "job",
    [
        exact_dedup.exact_duplicates,
        repeats.remove_repeats,
        packing.pack_documents,
        near_dedup.near_duplicates,
        language_id.with_known_language,
        mixing.mixed,
        license_scan.license_notices,
        lm_scoring.backoff_scores,
        lambda d: resampling.resample(d, d, 0.5),
        lambda d: embedding_dedup.near_embeddings(d.selectExpr("doc_id vec_id", "array(1.0) embedding", "1 label")),
    ],
)
def test_empty_table_gives_empty_result(empty, job):
    assert job(empty).count() == 0
