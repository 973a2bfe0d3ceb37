"""Genes and proteins that datasets on a disease reference more often than chance explains."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omniscore.operators.dedup import documents
from omniscore.operators.lookup import grouped_side
from omniscore.plans import duck_sql as _q
from omniscore.sinks import new_run_folder, read_report, write_report
from omniscore.sinks.snapshot import written_once
from omniscore.sources import TableFolder

LEAST_ASSOCIATION = 3.84  # chance alone exceeds it in one of twenty cases
REPORT_SCHEMA = "disease string, xref_id string, n_both long, n_disease long, n_id long, association double"


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Text in composed Unicode form, for which Spark has no function."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def disease_names(catalog: DataFrame) -> DataFrame:
    """``written`` and ``disease`` for each distinct spelling: lower case, composed, without outer
    spaces. Few spellings reach Python, not the documents."""
    written = catalog.select(F.explode("additional.disease").alias("written")).where(F.col("written").isNotNull()).distinct()
    name = F.trim(_composed(F.lower("written")))
    return written.select("written", name.alias("disease")).where(F.col("disease") != "")


def _log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the sum of O ln(O/E) over the four cells with or without each of two properties."""
    cells = [
        (both, first, second),
        (first - both, first, total - second),
        (second - both, total - first, second),
        (total - first - second + both, total - first, total - second),
    ]
    terms = [F.when(o > 0, o * F.ln(o * total / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def disease_associations(catalog: DataFrame, least: float = LEAST_ASSOCIATION) -> DataFrame:
    """Pairs of a disease and a cross-reference that at least two documents share, more than
    expected, with an association of ``least`` or more.

    Only documents with both a disease and an id count. Ids of a single document cannot be in
    a pair and are left out before diseases and ids meet; pairs are counted map-side.
    """
    none = F.array().cast("array<string>")
    xrefs = F.array_union(F.coalesce("crossReferences.ensembl", none), F.coalesce("crossReferences.uniprot", none))
    docs = documents(catalog.select("_id", F.col("additional.disease").alias("written"), F.array_compact(xrefs).alias("ids")))
    docs = docs.where(F.size("ids") > 0).select("_id", "ids", F.explode(F.array_distinct("written")).alias("written"))
    named = docs.join(grouped_side(disease_names(catalog), "disease-names"), "written")
    named = named.groupBy("_id").agg(F.collect_set("disease").alias("diseases"), F.first("ids").alias("ids"))
    named = written_once(named, "documents-with-diseases")
    total = F.lit(named.count()).cast("long")

    per_disease = named.select(F.explode("diseases").alias("disease")).groupBy("disease").agg(F.count("*").alias("n_disease"))
    per_id = named.select(F.explode("ids").alias("xref_id")).groupBy("xref_id").agg(F.count("*").alias("n_id")).where("n_id > 1")
    held = named.select("diseases", F.explode("ids").alias("xref_id")).join(grouped_side(per_id, "shared-ids"), "xref_id")
    pairs = held.select("xref_id", "n_id", F.explode("diseases").alias("disease"))
    both = pairs.groupBy("disease", "xref_id", "n_id").agg(F.count("*").alias("n_both")).where("n_both > 1")
    found = both.join(grouped_side(per_disease, "disease-counts"), "disease")
    association = _log_likelihood(F.col("n_both"), F.col("n_disease"), F.col("n_id"), total)
    found = found.where(F.col("n_both") * total > F.col("n_disease") * F.col("n_id")).withColumn("association", association)
    return found.where(F.col("association") >= least).select("disease", "xref_id", "n_both", "n_disease", "n_id", "association")


def disease_xref_associations_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the associations as a report with a header, in place of an earlier one; returns its rows."""
    out = out_path or new_run_folder(spark, "disease_xref_associations")
    write_report(disease_associations(TableFolder(spark, tables_dir).catalog()), out, replace=True)
    return read_report(spark, out, REPORT_SCHEMA)


# Reference SQL (DuckDB) ---------------------------------------------------------------

_CELLS = [
    ("a", "r", "c"),
    ("(r - a)", "r", "(n - c)"),
    ("(c - a)", "(n - r)", "c"),
    ("(n - r - c + a)", "(n - r)", "(n - c)"),
]
_TERMS = " + ".join(f"CASE WHEN {o} > 0 THEN {o} * ln({o}::DOUBLE * n / ({x}::DOUBLE * {y})) ELSE 0 END" for o, x, y in _CELLS)
DISEASE_XREF_ASSOCIATIONS_SQL = (
    f"WITH {_q.DOCS}, d AS (SELECT DISTINCT _id, trim(nfc_normalize(lower(w))) AS disease FROM "
    "(SELECT _id, unnest(additional.disease) AS w FROM docs) WHERE trim(w) <> ''), "
    "x AS (SELECT DISTINCT _id, i FROM (SELECT _id, unnest(list_concat(coalesce(crossReferences.ensembl, []), "
    "coalesce(crossReferences.uniprot, []))) AS i FROM docs) WHERE i IS NOT NULL), "
    "k AS (SELECT DISTINCT _id FROM d JOIN x USING (_id)), nn AS (SELECT count(*) AS n FROM k), "
    "dn AS (SELECT disease, count(*) AS r FROM d JOIN k USING (_id) GROUP BY disease), "
    "xn AS (SELECT i, count(*) AS c FROM x JOIN k USING (_id) GROUP BY i), "
    "b AS (SELECT disease, i, count(*) AS a FROM d JOIN x USING (_id) GROUP BY disease, i HAVING count(*) >= 2), "
    f"s AS (SELECT disease, i, a, r, c, n, 2 * ({_TERMS}) AS g FROM b JOIN dn USING (disease) JOIN xn USING (i), nn) "
    f"SELECT disease, i, a, r, c, g FROM s WHERE a * n > r * c AND g >= {LEAST_ASSOCIATION}"
)
