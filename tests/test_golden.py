"""Hand-worked cases over the small made-up catalog in ``tests/golden.py``."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from omniscore.operators.bounds import Bounds, metric_bounds
from omniscore.plans import domains, scoring
from omniscore.sources import read_catalog, read_connectivity, read_denominators
from tests import golden


@pytest.fixture(scope="module")
def files(scratch):
    root = os.path.join(scratch, "golden")
    os.makedirs(root, exist_ok=True)
    paths = {}
    for name, text in [
        ("catalog.jsonl", golden.CATALOG_JSONL),
        ("denominators.csv", golden.DENOMINATORS_CSV),
        ("connectivity.tsv", golden.CONNECTIVITY_TSV),
    ]:
        p = os.path.join(root, name)
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name.split(".")[0]] = p
    return paths


@pytest.fixture(scope="module")
def catalog(spark, files):
    return read_catalog(spark, files["catalog"], "json")


@pytest.fixture(scope="module")
def denoms(spark, files):
    return read_denominators(spark, files["denominators"], "csv")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_bounds(catalog):
    row = metric_bounds(catalog).first().asDict()
    assert row == golden.BOUNDS


def test_impact_scores(catalog, denoms):
    got = _rows(scoring.impact_scores(catalog, denoms), ["accession", "database", *scoring.METRICS])
    want = sorted(golden.IMPACT_SCORES)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and all(_close(x, y) for x, y in zip(g[2:], w[2:])), (g, w)


def test_import_reads_tsv_by_name(spark, files):
    df = read_connectivity(spark, files["connectivity"], "csv")
    assert {"accession", "database", "ajs_connectivity_score", "line_no"} <= set(df.columns)
    assert df.where(F.col("accession") == "REC3").first()["ajs_connectivity_score"] is None


def test_domain_report(catalog):
    rows = domains.domain_report(catalog).collect()
    links = [r for r in rows if r["total"] is not None]
    got = sorted((r["accession"], r["flatOmicsType"], r["flatSpecies"] or "", r["domain"], r["total"]) for r in links)
    assert got == [
        ("REC1", "Proteomics", "human", "kegg.compound", 2.0),
        ("REC1", "Proteomics", "human", "uniprot", 7.0),
        ("REC1", "Proteomics", "mouse", "kegg.compound", 2.0),
        ("REC1", "Proteomics", "mouse", "uniprot", 7.0),
        ("REC2", "Genomics", "", "go", 1.0),
        ("REC2", "Genomics", "", "other", 5.0),
        ("REC2", "Proteomics", "", "go", 1.0),
        ("REC2", "Proteomics", "", "other", 5.0),
    ]
    groups = {tuple(r[k] for k in domains.REPORT_KEYS) for r in rows}
    assert len(groups) == 12
    unnamed = [tuple(r[k] for k in domains.REPORT_KEYS) for r in rows if r["domain"] is None]
    assert len(unnamed) == len(set(unnamed)) > 0


def test_domain_report_allow_list(catalog):
    report = domains.wide_domain_report(catalog)
    assert report.count() == 4
    assert "other" not in report.columns
    assert len(report.columns) == len(domains.REPORT_KEYS) + 27


def test_domain_report_keeps_names_apart_and_can_be_written(spark, scratch):
    # A made-up record: names that differ in case, one like a key column, and a count of NaN.
    p = os.path.join(scratch, "names.jsonl")
    found = '["accession~1","uniprot~2","UniProt~3","uniprot~NaN"]'
    with open(p, "w") as fh:
        fh.write('{"_id":"c1","accession":"X","database":"d","additional":{"search_domains":%s}}\n' % found)
    out = os.path.join(scratch, "names-report")
    domains.domain_report(read_catalog(spark, p, "json")).write.parquet(out)
    got = {r["domain"]: r["total"] for r in spark.read.parquet(out).collect()}
    assert got == {"accession": 1.0, "uniprot": 2.0, "UniProt": 3.0}


def _one(spark, scratch, name, line):
    p = os.path.join(scratch, name)
    with open(p, "w") as fh:
        fh.write(line + "\n")
    return read_catalog(spark, p, "json")


def test_equal_bounds_give_null(spark, scratch, denoms):
    cat = _one(
        spark, scratch, "flat.jsonl",
        '{"_id":"f","accession":"F","database":"d","additional":{"citation_count":["3"],"download_count":["4"]},'
        '"scores":{"citationCount":3,"reanalysisCount":1,"viewCount":1,"downloadCount":0,"searchCount":1}}',
    )
    row = scoring.impact_scores(cat, denoms).first()
    assert row["citation"] is None and row["download"] is None


def test_malformed_download_count_raises(spark, scratch, denoms):
    cat = _one(
        spark, scratch, "bad_download.jsonl",
        '{"_id":"b","accession":"B","database":"d","additional":{"download_count":["abc"]},'
        '"scores":{"downloadCount":5}}',
    )
    with pytest.raises(Exception):
        scoring.impact_scores(cat, denoms).collect()


def test_fractional_denominator_raises(spark, scratch, catalog):
    p = os.path.join(scratch, "bad_denominators.csv")
    with open(p, "w") as fh:
        fh.write("OmicsType,denominator\nProteomics,1.5\n")
    with pytest.raises(Exception):
        scoring.impact_scores(catalog, read_denominators(spark, p, "csv")).collect()


def test_nan_search_count_scores_nan(spark, scratch, denoms):
    cat = _one(
        spark, scratch, "nan_search.jsonl",
        '{"_id":"n","accession":"N","database":"d","additional":{"omics_type":["Proteomics"],"search_count":["NaN"]}}',
    )
    assert math.isnan(scoring.impact_scores(cat, denoms).first()["connections"])


def test_bounds_object_matches_row(catalog):
    b = Bounds.of(catalog)
    assert b.lo("viewCount") == 10.0 and b.hi("downloadCount") == 200.0


def test_score_drift_by_database(catalog):
    from omniscore.plans.score_reports import score_drift_by_database

    got = {
        (r["database"], r["metric"]): (r["n_documents"], r["n_compared"], r["n_mismatch"], r["mean_abs_diff"],
                                       r["max_abs_diff"])
        for r in score_drift_by_database(catalog).collect()
    }
    # db1: a5 has text counts but no numeric copies; a4 has NaN copies; a2's search copy is NaN.
    assert got[("db1", "citation")] == (4, 2, 1, 0.0, 0.0)
    assert got[("db1", "view")] == (4, 2, 0, 0.0, 0.0)
    assert got[("db1", "search")] == (4, 1, 3, 0.0, 0.0)
    # db2: a6's first view count is 410 against a copy of 60; its download text 0.1 against 100.
    n, c, m, mean, mx = got[("db2", "view")]
    assert (n, c, m, mean, mx) == (3, 2, 1, 175.0, 350.0)
    n, c, m, mean, mx = got[("db2", "download")]
    assert (n, c, m) == (3, 2, 1) and _close(mean, 49.95) and _close(mx, 99.9)
    assert len(got) == 10
