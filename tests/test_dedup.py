"""Documents without their copies, on rows made up for the test."""

from __future__ import annotations

import os

import pytest

from omniscore.operators.dedup import whole_documents
from omniscore.plans import score_reports
from omniscore.sources import read_catalog


def test_whole_documents_keep_every_field(spark, scratch):
    path = os.path.join(scratch, "copied-rows")
    rows = [("a", 1), ("b", 2), ("a", 1), (None, 3), (None, 3), ("c", None)]
    for _ in range(3):
        spark.createDataFrame(rows, "_id string, n int").repartition(2).write.mode("append").parquet(path)
    spark.createDataFrame([("d", 4)], "_id string, n int").write.mode("append").parquet(path)
    expected = {("a", 1), ("b", 2), (None, 3), ("c", None), ("d", 4)}
    for source in (spark.read.parquet(path), spark.createDataFrame(rows + [("d", 4)], "_id string, n int")):
        got = [tuple(r) for r in whole_documents(source).collect()]
        assert len(got) == 5 and set(got) == expected


def test_a_small_database_is_one_file(spark, sf01, scratch):
    out = os.path.join(scratch, "balanced-scores")
    score_reports.document_scores_job(spark, sf01, out)
    files = [len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")])
             for d in os.listdir(out) if d.startswith("database=")]
    assert len(files) > 10 and max(files) <= 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_no_document_is_lost(spark, data_root, scale):
    catalog = read_catalog(spark, os.path.join(data_root, scale, "catalog.parquet"))
    kept = whole_documents(catalog)
    assert kept.count() == catalog.select("_id").distinct().count() == kept.select("_id").distinct().count()
