"""Queries without reference SQL, checked against plain-Python computations over the
same small tables (JSON parsing, union-find, exact quantiles and distinct counts)."""

from __future__ import annotations

import collections
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from omniscore.plans import browse, ingest, xrefs
from omniscore.streaming import domain_totals

FOLDERS = ["sf0.01", "odd"]
CLEAN = re.compile(r"\A[+-]?[0-9]+\Z")


def _table(root, name, columns=None):
    return pq.read_table(os.path.join(root, f"{name}.parquet"), columns=columns).to_pylist()


def _parse(doc):
    if doc is None or not doc.strip():
        return "blank", None
    try:
        obj = json.loads(doc)
    except ValueError:
        return "invalid", None
    if not isinstance(obj, dict):
        return "invalid", None
    return "parsed", obj


def _num(v):
    if isinstance(v, dict):
        v = next(iter(v.values()))
    return None if v is None else float(v)


def _docs(root):
    seen = {}
    for r in _table(root, "catalog"):
        seen.setdefault(r["_id"], r)
    return list(seen.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_ingest_matches_python_parser(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    want = []
    for r in _table(root, "catalog_export"):
        status, obj = _parse(r["doc"])
        if status != "parsed":
            continue
        add = obj.get("additional") or {}
        xref = obj.get("crossReferences") or {}
        vc, up = add.get("view_count"), xref.get("uniprot")
        oid = obj.get("_id")
        want.append(
            (
                r["line_id"],
                oid["$oid"] if isinstance(oid, dict) else oid,
                obj.get("accession"),
                obj.get("database"),
                None if vc is None else len(vc),
                None if up is None else len(up),
                _num((obj.get("scores") or {}).get("viewCount")),
            )
        )
    got = ingest.catalog_json_ingest_job(spark, root).collect()
    def norm(t):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)

    assert sorted(map(norm, map(tuple, got))) == sorted(map(norm, want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_summary_matches_python_parser(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in _table(root, "catalog_export"):
        status, _ = _parse(r["doc"])
        c = want[r["file_name"]]
        c[0] += 1
        c[{"blank": 1, "invalid": 2, "parsed": 3}[status]] += 1
    got = {r["file_name"]: [r["n_lines"], r["n_blank"], r["n_invalid"], r["n_parsed"]]
           for r in ingest.export_quarantine_summary_job(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_xref_components_match_union_find(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    docs = _docs(root)
    parent = {d["_id"]: d["_id"] for d in docs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for d in docs:
        x = d["crossReferences"] or {}
        for k in (x.get("ensembl") or []) + (x.get("uniprot") or []):
            if k is None:
                continue
            if k in owner:
                a, b = find(owner[k]), find(d["_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = d["_id"]
    comp = {i: find(i) for i in parent}
    size = collections.Counter(comp.values())
    got = {r["_id"]: (r["component"], r["size"]) for r in xrefs.xref_components_job(spark, root).collect()}
    assert got == {i: (c, size[c]) for i, c in comp.items()}


def _views(d):
    vc = (d["additional"] or {}).get("view_count") or []
    v = vc[0] if vc else None
    if v is not None and CLEAN.match(v) and -(2**31) <= int(v) < 2**31:
        return int(v)
    return 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_view_quantiles_within_one_percent_rank(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    groups = collections.defaultdict(list)
    for d in _docs(root):
        groups[d["database"]].append(_views(d))
    for r in browse.approx_view_quantiles_job(spark, root).collect():
        vals = sorted(groups[r["database"]])
        n = len(vals)
        assert r["n_documents"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"])]:
            exact_rank = max(0, math.ceil(q * n) - 1)
            lo, hi = vals.index(got), n - 1 - vals[::-1].index(got)
            gap = 0 if lo <= exact_rank <= hi else min(abs(lo - exact_rank), abs(hi - exact_rank))
            assert gap <= 0.01 * n + 1, (r["database"], q, got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_uniprot_within_five_percent(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    ids, docs = collections.defaultdict(set), collections.Counter()
    for d in _docs(root):
        docs[d["database"]] += 1
        for u in ((d["crossReferences"] or {}).get("uniprot") or []):
            if u is not None:
                ids[d["database"]].add(u)
    got = browse.approx_distinct_xrefs_job(spark, root).collect()
    assert {r["database"] for r in got} == set(docs)
    for r in got:
        assert r["n_documents"] == docs[r["database"]]
        exact = len(ids[r["database"]])
        assert abs(r["distinct_uniprot"] - exact) <= 0.05 * exact, (r["database"], r["distinct_uniprot"], exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_domain_totals_stream_matches_python(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    seen, totals = set(), collections.defaultdict(lambda: [None, 0])
    for r in sorted(_table(root, "catalog_export"), key=lambda r: r["line_id"]):
        status, obj = _parse(r["doc"])
        if status != "parsed":
            continue
        oid = obj["_id"]["$oid"] if isinstance(obj.get("_id"), dict) else obj.get("_id")
        if oid in seen:
            continue
        seen.add(oid)
        for t in ((obj.get("additional") or {}).get("search_domains") or []):
            if t is None:
                continue
            parts = t.split("~")
            c = None
            if len(parts) > 1:
                try:
                    c = float(parts[1]) if parts[1].strip().lower() != "nan" else None
                except ValueError:
                    c = None
            e = totals[parts[0]]
            e[1] += 1
            if c is not None:
                e[0] = c if e[0] is None else e[0] + c
    got = {r["domain"]: [r["total"], r["n_tokens"]]
           for r in domain_totals.domain_totals_stream_job(spark, root, os.path.join(scratch, f"dts-{folder}")).collect()}
    assert set(got) == set(totals)
    for k, (t, n) in totals.items():
        assert got[k][1] == n
        assert (got[k][0] is None and t is None) or math.isclose(got[k][0], t, rel_tol=1e-9) or (
            math.isnan(got[k][0]) and math.isnan(t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_xref_component_summary_matches_union_find(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    docs = _docs(root)
    parent = {d["_id"]: d["_id"] for d in docs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids_of = {}
    owner = {}
    for d in docs:
        x = d["crossReferences"] or {}
        ids = {k for k in (x.get("ensembl") or []) + (x.get("uniprot") or []) if k is not None}
        ids_of[d["_id"]] = ids
        for k in ids:
            if k in owner:
                a, b = find(owner[k]), find(d["_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = d["_id"]
    members = collections.defaultdict(list)
    for d in docs:
        members[find(d["_id"])].append(d)
    want = {}
    for comp, ds in members.items():
        counts = collections.Counter(k for d in ds for k in ids_of[d["_id"]])
        dbs = {d["database"] for d in ds if d["database"] is not None}
        if counts:
            best = max(counts.values())
            top = (min(k for k, n in counts.items() if n == best), best)
        else:
            top = (None, None)
        want[comp] = (len(ds), len(dbs), *top)
    got = {
        r["component"]: (r["size"], r["n_databases"], r["top_xref_id"], r["top_xref_documents"])
        for r in xrefs.xref_component_summary_job(spark, root).collect()
    }
    assert got == want


def test_xref_components_same_without_broadcast(spark, data_root, monkeypatch):
    """Frontiers joined by shuffle instead of broadcast give the same components."""
    from omniscore.operators import components

    root = os.path.join(data_root, "odd")
    broadcast = sorted(tuple(r) for r in xrefs.xref_components_job(spark, root).collect())
    monkeypatch.setattr(components, "FRONTIER_BROADCAST_ROWS", 0)
    shuffled = sorted(tuple(r) for r in xrefs.xref_components_job(spark, root).collect())
    assert shuffled == broadcast
