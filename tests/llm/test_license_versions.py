"""Licences that differ by a few words or a number are told apart."""

from __future__ import annotations

from omniscore.llm.license_scan import TEMPLATES, license_notices


def test_each_notice_names_its_own_licence(spark):
    rows = [(i, f"Some words of a made-up file.\n# {text}\nMore words follow here.") for i, (_, text) in enumerate(TEMPLATES)]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(TEMPLATES)]
