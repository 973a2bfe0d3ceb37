"""Physical plan checks: no Python in the row path, broadcast lookups, pruned scans."""

from __future__ import annotations

import os

from omniscore.operators.bounds import metric_bounds
from omniscore.plans import catalog_views, domains, scoring
from omniscore.sources import read_catalog, read_denominators


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_impact_scores_plan(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    denoms = read_denominators(spark, os.path.join(sf01, "omics_denominators.parquet"))
    plan = _plan(scoring.impact_scores(catalog, denoms))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_bounds_scan_reads_only_scores(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    plan = _plan(metric_bounds(catalog))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<scores:") and "additional" not in schema
    assert "Exchange hashpartitioning" not in plan


def test_database_filter_reaches_scan(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    plan = _plan(catalog_views.database_filter(catalog, "GenoShelf"))
    assert "PushedFilters: [IsNotNull(database), EqualTo(database,GenoShelf)]" in plan


def test_top_k_limits_before_shuffle(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    plan = _plan(domains.top_domains_per_database(catalog))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _read_schemas(plan: str) -> list[str]:
    return [part.split("\n")[0].split(", ")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_facets_read_only_annotation_fields(spark, sf01):
    from omniscore.plans import browse

    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    (schema,) = _read_schemas(_plan(browse.annotation_facets(catalog)))
    assert "species" in schema and "view_count" not in schema and "search_domains" not in schema


def test_first_n_shuffles_only_chosen_documents(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    denoms = read_denominators(spark, os.path.join(sf01, "omics_denominators.parquet"))
    plan = _plan(scoring.impact_scores(catalog, denoms, first_n=500))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The top-k runs over a scan of the key columns alone.
    assert "struct<_id:string,accession:string,database:string>" in _read_schemas(plan)


def test_allow_listed_report_aggregates_once(spark, sf01):
    from omniscore.schema import ALLOWED_DOMAINS

    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    plan = _plan(domains.wide_domain_report(catalog, ALLOWED_DOMAINS))
    # One shuffle for the document dedup, one for the report's grouping.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PivotFirst" not in plan


def _logical_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _logical_nodes(children.apply(i))


def test_document_scores_dedup_carries_no_arrays(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    denoms = read_denominators(spark, os.path.join(sf01, "omics_denominators.parquet"))
    df = scoring.document_scores(catalog, denoms)
    aggregates = [n for n in _logical_nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Aggregate"]
    assert aggregates
    assert all("array<" not in n.schema().simpleString() for n in aggregates)
