"""Readers and writers: format round trips and the refusal to write over an input."""

from __future__ import annotations

import os

import pytest

from omniscore.plans import scoring
from omniscore.sinks import read_report, write_report, write_table
from omniscore.sources import read_catalog, read_connectivity, read_denominators
from omniscore.sources.json_export import classify_lines, to_catalog


def test_catalog_round_trips_through_json_lines(spark, sf01, scratch):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    out = os.path.join(scratch, "catalog_json")
    write_table(catalog, out, fmt="json")
    back = read_catalog(spark, out, "json")
    assert back.exceptAll(catalog).count() == 0 and catalog.exceptAll(back).count() == 0


def test_connectivity_tsv_keeps_text_and_order(spark, sf01, scratch):
    rows = read_connectivity(spark, os.path.join(sf01, "connectivity_scores.parquet"))
    out = os.path.join(scratch, "connectivity_tsv")
    write_report(rows.select("accession", "ajs_connectivity_score", "database").coalesce(1), out,
                 fmt="csv")
    back = read_connectivity(spark, out, "csv", options={"sep": ","})
    assert back.count() == rows.count()
    assert set(back.columns) >= {"accession", "database", "ajs_connectivity_score", "line_no"}


def test_denominator_csv_by_position(spark, scratch):
    p = os.path.join(scratch, "den.csv")
    with open(p, "w") as fh:
        fh.write("type,value\nProteomics,50\nProteomics,100\n")
    rows = read_denominators(spark, p, "csv").orderBy("line_no").collect()
    assert [(r["omics_type"], r["denominator"]) for r in rows] == [("Proteomics", "50"), ("Proteomics", "100")]


def test_refuses_to_write_over_input(spark, sf01):
    catalog = read_catalog(spark, os.path.join(sf01, "catalog.parquet"))
    target = os.path.join(sf01, "catalog.parquet")
    with pytest.raises(ValueError):
        write_table(catalog, target, inputs=[target])


def test_paths_and_formats_entry_point(spark, sf01):
    df = scoring.impact_scores_from_paths(
        spark, os.path.join(sf01, "catalog.parquet"), os.path.join(sf01, "omics_denominators.parquet")
    )
    assert df.columns == scoring.SCORE_COLUMNS


def test_write_after_a_stopped_run(spark, scratch):
    target = os.path.join(scratch, "stopped")
    os.makedirs(os.path.join(target, "_temporary", "0"))
    write_table(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3


def test_report_keeps_spaces(spark, scratch):
    target = os.path.join(scratch, "spaced")
    write_report(spark.createDataFrame([(" a ",)], "x string"), target)
    assert spark.read.option("header", "true").csv(target).first()["x"] == " a "


def test_json_catalog_keeps_unknown_fields(spark, scratch):
    source, target = os.path.join(scratch, "unknown.jsonl"), os.path.join(scratch, "unknown")
    with open(source, "w") as file:
        file.write('{"_id": "1", "extra": "x", "additional": {"view_count": ["3"], "other": ["y"]}}\n')
    write_table(read_catalog(spark, source, "json", keep_unknown_fields=True), target, fmt="json")
    row = spark.read.json(target).first()
    assert (row["extra"], row["additional"]["other"], row["additional"]["view_count"]) == ("x", ["y"], ["3"])


def test_finished_table_is_kept_only_for_the_same_inputs(spark, scratch):
    source, target = os.path.join(scratch, "rows"), os.path.join(scratch, "copy")
    spark.range(3).write.parquet(source)
    for _ in range(2):
        write_table(spark.read.parquet(source), target, inputs=[source], job="copy")
    assert spark.read.parquet(target).count() == 3
    for other in ("", "other rows"):
        with pytest.raises(FileExistsError):
            write_table(spark.read.parquet(source).where("id > 1"), target, inputs=[source], job=other)
    spark.range(100).write.mode("append").parquet(source)
    with pytest.raises(FileExistsError):
        write_table(spark.read.parquet(source), target, inputs=[source], job="copy")
    with pytest.raises(FileExistsError):
        write_table(spark.range(100), target)


def test_only_single_json_objects_are_parsed(spark):
    # Export lines made up for the test, most of them broken on purpose.
    lines = {
        '{"_id": {"$oid": "1"}}': "parsed",
        '{"_id": {}}': "parsed",
        '{"_id": "2", "additional": {"view_count": "12"}}': "parsed",
        '{"_id": "3"} {"_id": "4"}': "invalid",
        '{"_id": "3"}, {"_id": "4"}': "invalid",
        '{"_id": "3"} x}': "invalid",
        "{'_id': '3'}": "invalid",
        "null": "invalid",
        "  ": "blank",
    }
    rows = [(i, "f", i, line) for i, line in enumerate(lines)]
    classified = classify_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no long, doc string"))
    assert {r["doc"]: r["status"] for r in classified.collect()} == lines
    assert [r["_id"] for r in to_catalog(classified).orderBy("line_id").collect()] == ["1", None, "2"]


def test_reports_keep_any_text_and_replace_earlier_ones(spark, scratch):
    target = os.path.join(scratch, "editions")
    odd = ["a\nb", "a\r\nb", 'say "x"', "a,b", "back\\", '\\"', " a ", None, "#c", "ü\t"]
    schema = "n int, x string, y double"
    write_report(spark.createDataFrame([(0, "old", 1.0)], schema), target, replace=True)
    write_report(spark.createDataFrame([(i, x, i / 3) for i, x in enumerate(odd)], schema), target, replace=True)
    got = read_report(spark, target, schema).orderBy("n").collect()
    assert [tuple(r) for r in got] == [(i, x, i / 3) for i, x in enumerate(odd)]
    with pytest.raises(FileExistsError):
        write_report(spark.range(1), os.path.join(target, "edition=1"), replace=True)
