"""Updates between two catalog snapshots, on documents made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from omniscore.plans import snapshot_diff
from omniscore.plans.snapshot_diff import apply_updates, snapshot_updates

SCHEMA = "_id string, name string, tags array<string>, additional struct<tissue:array<string>,disease:array<string>>, scores struct<viewCount:double>, change string"
NAN = float("nan")


@pytest.fixture(params=["broadcast hashes", "joined ids"])
def look_up(request, monkeypatch):
    """Each way to look up the documents that differ, whatever their number."""
    if request.param == "joined ids":
        monkeypatch.setattr(snapshot_diff, "HASHED_IDS", -1)


def test_updates_name_each_changed_field_and_turn_old_into_new(spark, look_up):
    old = [
        ("same", "n", ["a", None], (["x"], None), (NAN,), "c"),
        ("nulls", None, None, None, (None,), None),
        ("gone", "n", [], None, None, None),
        ("edited", "n", ["a", "b"], (["x"], ["y"]), (1.0,), "c"),
        ("emptied", "n", None, (["x"], None), (NAN,), None),
    ]
    new = [
        old[0],
        ("nulls", None, None, (None, None), None, None),
        ("edited", None, ["b", "a"], (["x"], ["z"]), (1.0,), "d"),
        ("emptied", "n", [], None, (0.0,), None),
        ("fresh", "n", ["a"], (None, ["y"]), None, None),
    ]
    before = spark.createDataFrame([*old, old[3], old[3]], SCHEMA)
    after = spark.createDataFrame([*new, new[4]], SCHEMA)
    updates = snapshot_updates(before, after)
    assert {r._id: (r["change"], r.fields) for r in updates.collect()} == {
        "gone": ("removed", []),
        "edited": ("changed", ["additional.disease", "change", "name", "tags"]),
        "emptied": ("changed", ["additional.tissue", "scores.viewCount", "tags"]),
        "fresh": ("added", []),
    }
    values = {r._id: r.document for r in updates.collect()}
    assert values["gone"] is None and values["edited"].additional.tissue is None and values["edited"].additional.disease == ["z"]
    assert snapshot_updates(apply_updates(before, updates), after).count() == 0
    assert snapshot_updates(before.limit(0), after.limit(0)).count() == 0


def test_documents_without_an_id(spark, look_up):
    rows = spark.createDataFrame([(None, "n"), (None, "n"), ("a", "n")], "_id string, name string")
    none = rows.limit(0)
    found = lambda old, new: sorted((r._id or "", r["change"]) for r in snapshot_updates(old, new).collect())
    assert found(rows, none) == [("", "removed"), ("a", "removed")]
    assert found(none, rows) == [("a", "added")]
    assert found(rows, rows) == [("", "removed")]


def test_each_snapshot_is_read_once_for_the_values(spark, scratch):
    for name, value in (("older", "x"), ("newer", "y")):
        rows = [("kept", value), (name, value)]
        spark.createDataFrame(rows, "_id string, name string").write.parquet(f"{scratch}/{name}")
    old, new = (spark.read.parquet(f"{scratch}/{name}") for name in ("older", "newer"))
    updates = snapshot_updates(old, new)
    plan = updates._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert [sum(f"/{name}]" in line for line in scans) for name in ("older", "newer")] == [1, 1]
    assert {(r._id, r["change"]) for r in updates.collect()} == {("kept", "changed"), ("older", "removed"), ("newer", "added")}


def test_a_document_found_by_the_hash_of_another_is_no_update(spark, monkeypatch):
    monkeypatch.setattr(snapshot_diff.F, "xxhash64", lambda column: F.length(column).cast("long"))
    old = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "_id string, name string")
    new = spark.createDataFrame([("a", "y"), ("b", "x"), ("d", "x")], "_id string, name string")
    found = {(r._id, r["change"]) for r in snapshot_updates(old, new).collect()}
    assert found == {("a", "changed"), ("c", "removed"), ("d", "added")}


def test_ids_are_looked_up_by_hash(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "x")], "_id string, name string")
    plan = snapshot_updates(rows, rows.withColumn("name", F.lit("y")))._jdf.queryExecution().optimizedPlan().toString()
    semi = [line for line in plan.split("\n") if "LeftSemi" in line]
    assert len(semi) == 2 and all("xxhash64(_id" in line for line in semi)
