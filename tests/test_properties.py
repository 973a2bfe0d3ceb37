"""Laws the jobs must keep on any input: flattening row counts, independence from
partitioning, and patches that touch only their own field."""

from __future__ import annotations

import os

import pytest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from omniscore.operators.flatten import METRIC_ARRAYS
from omniscore.plans import catalog_views, scoring
from omniscore.schema import CATALOG_SCHEMA
from omniscore.sources import read_catalog, read_denominators

ELEMENT = st.one_of(st.none(), st.sampled_from(["0", "7", "12.0", " 3", "abc", "-2", "NaN", "1e3", ""]))
ARRAY = st.one_of(st.none(), st.lists(ELEMENT, max_size=3))


@st.composite
def documents(draw):
    n = draw(st.integers(min_value=1, max_value=6))
    docs = []
    for i in range(n):
        additional = None
        if draw(st.booleans()):
            additional = {f: draw(ARRAY) for f, _ in ((s, 0) for s, _ in METRIC_ARRAYS)}
        docs.append((f"id{i}", f"A{i % 3}", "db", None, None, additional, None, None))
    return docs


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=documents())
def test_flatten_row_count_is_product_of_lengths(spark, docs):
    df = spark.createDataFrame(docs, CATALOG_SCHEMA)
    expected = 0
    for d in docs:
        m = 1
        for f, _ in METRIC_ARRAYS:
            a = (d[5] or {}).get(f)
            m *= max(1, len(a) if a else 0)
        expected += m
    assert catalog_views.flatten_metrics(df).count() == expected
    counted = catalog_views.flatten_row_counts(df).agg(F.sum("metric_rows")).first()[0]
    assert counted == expected


def test_copies_count_once(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    doubled = catalog.unionByName(catalog)
    assert catalog_views.flatten_metrics(doubled).count() == catalog_views.flatten_metrics(catalog).count()


def test_scores_do_not_depend_on_partitioning(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    denoms = read_denominators(spark, os.path.join(sf01, "omics_denominators.parquet"))
    a = sorted(map(str, scoring.impact_scores(catalog, denoms).collect()))
    b = sorted(map(str, scoring.impact_scores(catalog.repartition(13), denoms.repartition(3)).collect()))
    assert a == b


def _without_connections(rows):
    out = {}
    for r in rows:
        d = r.asDict(recursive=True)
        if d["additional"] is not None:
            d["additional"].pop("normalized_connections")
        out[d["_id"]] = repr(sorted(d.items(), key=lambda kv: kv[0]))
    return out


def test_wide_report_equals_long_report(spark, sf01):
    """The export's columns hold the totals of the report's rows."""
    from omniscore.plans.domains import REPORT_KEYS, domain_column, domain_report, wide_domain_report
    from omniscore.schema import ALLOWED_DOMAINS
    from omniscore.sources import TableFolder

    catalog = TableFolder(spark, sf01).catalog()
    want = {}
    for r in domain_report(catalog).collect():
        if r["domain"] in ALLOWED_DOMAINS:
            want.setdefault(tuple(r[k] for k in REPORT_KEYS), {})[r["domain"]] = r["total"]
    got = wide_domain_report(catalog).collect()
    assert len(got) == len(want) > 0
    for r in got:
        own = want[tuple(r[k] for k in REPORT_KEYS)]
        for domain in ALLOWED_DOMAINS:
            assert r[domain_column(domain)] == pytest.approx(own.get(domain))
