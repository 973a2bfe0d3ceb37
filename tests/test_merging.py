"""Merge of exported documents into a catalog, on rows made up for the test."""

from __future__ import annotations

import os

from omniscore.plans.merging import merge_export_snapshot
from omniscore.schema import CATALOG_SCHEMA


def test_merge_replaces_adds_and_keeps(spark, scratch):
    root = os.path.join(scratch, "merging")
    more = "_id string, accession string, database string, name string, additional struct<view_count:array<string>,other:string>, extra int"
    old = [("1", "A", "x", "old", (["1"], "o"), 7), ("2", "B", "x", "kept", (["2"], "p"), 8), ("2", "B", "x", "kept", (["2"], "p"), 8)]
    spark.createDataFrame(old, more).write.parquet(f"{root}/catalog")
    lines = [
        '{"_id": {"$oid": "1"}, "accession": "A", "additional": {"view_count": [5]}}',
        '{"_id": {"$oid": "3"}, "name": "first"}',
        '{"_id": {"$oid": "3"}, "name": "second"}',
        '{"name": "no id"}',
        '{"_id": ',
        None,
    ]
    rows = [(i, "f.jsonl", i, line) for i, line in enumerate(lines)]
    export = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, doc string")
    export.write.parquet(f"{root}/export")

    merged = merge_export_snapshot(spark, f"{root}/catalog", f"{root}/export", f"{root}/new")
    docs = {r._id: r for r in merged.documents(spark).collect()}
    assert {i: (r.change, r.name, r.extra) for i, r in docs.items()} == {
        "1": ("replaced", None, None), "2": ("kept", "kept", 8), "3": ("added", "second", None)
    }
    assert docs["1"].additional.view_count == ["5"] and docs["1"].additional.other is None
    assert docs["2"].additional.other == "p" and docs["3"].additional is None
    left = {r.line_no: (r.raw_text, r.reason) for r in spark.read.parquet(merged.quarantine).collect()}
    assert left == {3: (lines[3], "no_id"), 4: (lines[4], "invalid"), 5: (None, "blank")}

    again = merge_export_snapshot(spark, merged.catalog, f"{root}/export", f"{root}/again")
    new, newer = spark.read.parquet(merged.catalog), spark.read.parquet(again.catalog)
    assert new.exceptAll(newer).count() == 0 and newer.exceptAll(new).count() == 0
    assert {r.change for r in spark.read.parquet(again.changes).collect()} == {"replaced"}
    assert set(CATALOG_SCHEMA.names) - set(new.columns) == {"description", "crossReferences", "scores"}
