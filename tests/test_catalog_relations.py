"""Vocabulary, percentiles, running totals and related datasets."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from omniscore.operators import components
from omniscore.operators.components import connected_components
from omniscore.operators.running import running_totals
from omniscore.plans import associations, consolidation, percentiles, related, vocabulary
from omniscore.schema import METRICS
from tests.compare import check_against_sql


def test_vocabulary_matches_its_sql(spark, sf01):
    check_against_sql(vocabulary.update_omics_vocabulary_job(spark, sf01), vocabulary.UPDATE_OMICS_VOCABULARY_SQL, sf01)


def test_vocabulary_keeps_order_nulls_and_other_fields(spark):
    listed = spark.createDataFrame(
        [(3, "PROTEOMICS"), (2, "Proteomics"), (4, " RNA "), (5, None)], "line_no long, omics_type string"
    )
    types = {
        "a": ["proteomics", None, "other", " Proteomics ", "proteomics"],
        "b": None,
        "c": [],
        "d": ["rna"],
        "e": ["Proteomics"],
    }
    rows = [(i, (t, ["5"]), "x") for i, t in types.items()] + [("f", None, "y")]
    schema = "_id string, additional struct<omics_type:array<string>,view_count:array<string>>, types string"
    new = vocabulary.respelled(spark.createDataFrame(rows, schema), listed)
    got = {r._id: r for r in new.collect()}
    assert got["f"].additional is None and got["f"].n_changed == 0
    assert {i: (got[i].additional.omics_type, got[i].n_changed) for i in types} == {
        "a": (["Proteomics", None, "other", "Proteomics", "Proteomics"], 3),
        "b": (None, 0),
        "c": ([], 0),
        "d": ([" RNA "], 1),
        "e": (["Proteomics"], 0),
    }
    assert all(got[i].additional.view_count == ["5"] and got[i].types == "x" for i in types)
    assert vocabulary.respelled(new.drop("n_changed"), listed).where("n_changed > 0").count() == 0


def test_percentiles_match_their_sql(spark, sf01):
    df = percentiles.impact_percentiles_job(spark, sf01)
    assert df.columns == ["_id", "primary_type", *METRICS]
    check_against_sql(df, percentiles.IMPACT_PERCENTILES_SQL, sf01)


def test_running_totals_of_a_large_group(spark):
    rng = random.Random(1)
    rows = [(g, v, rng.randrange(9)) for g in ("hot", None, "b") for v in rng.sample(range(9999), 3000 if g == "hot" else 5)]
    df = spark.createDataFrame(rows, "g string, v long, n long").repartition(6)
    expected, totals = {}, Counter()
    for g, v, n in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        totals[g] += n
        expected[g, v] = totals[g]
    got = running_totals(df, ["g"], "v", "n").collect()
    assert {(r.g, r.v): r.running for r in got} == expected and all(r.total == totals[r.g] for r in got)


def test_components_leave_only_their_result(spark, scratch):
    root = os.path.join(scratch, "component-rounds")
    edges = spark.createDataFrame([(i, i // 2 * 2 + k) for i in range(40) for k in (0, 2)], "item int, key int")
    found = connected_components(edges.select("item").distinct(), edges, root)
    assert {r.component for r in found.collect()} == {0}
    assert len(os.listdir(root)) == 1


def test_component_rounds_use_only_pairs_that_link(spark, monkeypatch):
    rows, write = {}, components._materialize

    def counted(df, path, flag=None):
        table, n = write(df, path, flag)
        rows[os.path.basename(path)] = table.count()
        return table, n

    monkeypatch.setattr(components, "_materialize", counted)
    own = [(item, f"own-{item}-{k}") for item in range(20) for k in range(10)]
    shared = [(item, f"shared-{item // 2}-{k}") for item in range(20) for k in range(5)]
    edges = spark.createDataFrame(own + shared, "item int, key string")
    found = connected_components(edges.select("item").distinct(), edges)
    assert {(r.item, r.component) for r in found.collect()} == {(i, i // 2 * 2) for i in range(20)}
    assert rows["edges"] == 20


def check_related(spark, path, tolerance=related.TOLERANCE):
    catalog = spark.read.parquet(path)
    ids = {r._id: {i for i in r.ids if i is not None} for r in related.linked_documents(catalog).collect()}
    holders = defaultdict(set)
    for doc, own in ids.items():
        for i in own:
            holders[i].add(doc)
    got = defaultdict(list)
    for r in related.related_datasets(catalog, tolerance=tolerance).orderBy("_id", "rank").collect():
        got[r._id].append(r)
    for doc, own in ids.items():
        true = Counter()
        for i in own:
            for other in holders[i]:
                true[other] += 1 / len(holders[i])
        del true[doc]
        best = sorted(true.values(), reverse=True)[:10]
        rows = got[doc]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.related_id for r in rows} - {doc}) == len(rows) >= sum(b > tolerance for b in best)
        for r, b in zip(rows, best):
            assert abs(r.relatedness - true[r.related_id]) <= tolerance and abs(r.relatedness - b) <= tolerance
    return holders


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_related_datasets(spark, data_root, scale):
    check_related(spark, os.path.join(data_root, scale, "catalog.parquet"))


def test_an_id_of_a_third_of_all_documents(spark, scratch):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        own = [f"g{rng.randrange(900)}" for _ in range(rng.randrange(4))] + ["everywhere"] * (i % 3 == 0)
        rows.append((str(i), "db", (own, [None, *own[:1]])))
    path = os.path.join(scratch, "hot-id")
    schema = "_id string, database string, crossReferences struct<ensembl:array<string>,uniprot:array<string>>"
    spark.createDataFrame(rows, schema).write.parquet(path)
    holders = check_related(spark, path)
    assert len(holders["everywhere"]) == 500
    assert related.telling_ids(spark.read.parquet(path)).where("key = 'everywhere'").count() == 0


def test_consolidated_keys_match_their_sql(spark, sf01):
    check_against_sql(consolidation.consolidate_catalog_keys_job(spark, sf01), consolidation.CONSOLIDATE_CATALOG_KEYS_SQL, sf01)


def test_consolidation_takes_the_newest_value_of_each_field(spark, scratch):
    root = os.path.join(scratch, "consolidation")
    schema = "_id string, accession string, database string, name string, additional struct<a:array<string>,b:string>, extra double"
    rows = [
        ("1", "A", "x", "first", (["1"], "b1"), 1.0),
        ("2", "A", "x", "second", ([], None), float("nan")),
        ("3", "A", "x", None, None, None),
        ("3", "A", "x", None, None, None),
        ("4", "A", "X", "other", None, None),
        ("5", None, "x", "no key", None, None),
        ("6", None, "x", "no key", None, None),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/catalog")
    out = consolidation.consolidated_snapshot(spark, f"{root}/catalog", f"{root}/new")
    docs = {r._id: r for r in spark.read.parquet(out.catalog).collect()}
    assert set(docs) == {"3", "4", "5", "6"} and docs["4"].additional is None
    merged = docs["3"]
    assert (merged.name, merged.additional.a, merged.additional.b) == ("second", [], "b1") and merged.extra != merged.extra
    assert {tuple(r) for r in spark.read.parquet(out.replaced).collect()} == {("1", "3"), ("2", "3")}
    again = consolidation.consolidated_snapshot(spark, out.catalog, f"{root}/again")
    assert spark.read.parquet(again.replaced).count() == 0 and spark.read.parquet(again.catalog).count() == 4


def test_associations_match_their_sql(spark, sf01):
    found = associations.disease_xref_associations_job(spark, sf01)
    check_against_sql(found, associations.DISEASE_XREF_ASSOCIATIONS_SQL, sf01)


def test_associations_ignore_case_spaces_and_unicode_form(spark):
    # Made up: three spellings of one disease, always with the same gene.
    rows = [(str(i), ([d],), (["g"], None)) for i, d in enumerate(["Sj\u00f6gren ", "sjo\u0308gren", " SJ\u00d6GREN"])]
    rows += [(str(i), (["flu", None, " "],), ([f"h{i % 4}"], ["h"])) for i in range(3, 20)]
    schema = "_id string, additional struct<disease:array<string>>, crossReferences struct<ensembl:array<string>,uniprot:array<string>>"
    found = associations.disease_associations(spark.createDataFrame(rows, schema)).collect()
    assert [(r.n_both, r.n_disease, r.n_id) for r in found if r.disease == "sj\u00f6gren"] == [(3, 3, 3)]
