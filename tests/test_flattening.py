"""Flattened annotations of documents made up for the test, some of them stored more than once."""

from __future__ import annotations

from collections import Counter

import pytest

from omniscore.plans import catalog_views, domains
from omniscore.schema import CATALOG_SCHEMA
from omniscore.sources import read_catalog


def document(key, **arrays):
    return {"_id": key, "accession": f"A-{key}", "database": None, "additional": arrays or None}


@pytest.fixture(scope="module")
def catalog(spark, scratch):
    full = document("full", search_domains=["go~1", "go~x", None], tissue=["a", "b"], view_count=["5", "6"])
    rows = [full, document("bare"), document("empty", search_domains=[], species=[None]), document(None, disease=["d"])]
    path = f"{scratch}/flattened-catalog"
    for part in (rows, [full, full, rows[3]]):
        spark.createDataFrame(part, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return read_catalog(spark, path)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_tokens_of_copied_and_odd_documents(catalog):
    found = domains.domain_tokens(catalog)
    assert Counter((r._id, r.flatTissue, r.flatDisease, r.finalDomain, r.domainCount) for r in found.collect()) == Counter(
        [("full", t, None, *token) for t in "ab" for token in (("go", 1.0), ("go", None), (None, None))]
        + [("bare", None, None, None, None), ("empty", None, None, None, None), (None, None, "d", None, None)]
    )


def test_tokens_are_split_without_a_shuffle_of_documents(catalog):
    assert shuffles(domains.domain_tokens(catalog)) == 0


def test_annotations_of_copied_and_odd_documents(catalog):
    found = catalog_views.flatten_annotations(catalog)
    assert Counter((r._id, r.flatDomain, r.flatTissue, r.flatDisease, r.flatViewCount) for r in found.collect()) == Counter(
        [("full", d, t, None, v) for d in ("go~1", "go~x", None) for t in "ab" for v in "56"]
        + [("bare", None, None, None, None), ("empty", None, None, None, None), (None, None, None, "d", None)]
    )


def test_annotations_are_flattened_without_a_shuffle_of_documents(catalog):
    assert shuffles(catalog_views.flatten_annotations(catalog)) == 0
