"""Ingest of JSON-lines catalog exports.

Parsed documents are written as a catalog table and every other line to a quarantine
table with its file, line number and raw text, so that no line is lost silently: the
two tables together always hold every line read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.operators.bounds import Bounds
from omniscore.plans.scoring import _scoring_fields, metric_documents, score_flattened
from omniscore.sinks import new_run_folder, write_table
from omniscore.sinks.snapshot import stored
from omniscore.sources import TableFolder
from omniscore.sources.json_export import classify_lines, quarantine, to_catalog


def ingest_summary(docs: DataFrame) -> DataFrame:
    """Per parsed line: id, key, element counts of view counts and UniProt ids, view score."""
    def n(c: str):
        return F.when(F.col(c).isNotNull(), F.size(c))

    return docs.select(
        "line_id",
        "_id",
        "accession",
        "database",
        n("additional.view_count").alias("view_count_elements"),
        n("crossReferences.uniprot").alias("uniprot_elements"),
        F.col("scores.viewCount").alias("score_view"),
    )


def ingest_export(spark: SparkSession, export_path: str, out_dir: str, fmt: str = "parquet") -> tuple[str, str]:
    """Parse the export at ``export_path`` into ``<out_dir>/catalog`` and ``<out_dir>/quarantine``.

    Raises if the written tables do not add up to the lines read.
    """
    export = spark.read.format(fmt).load(export_path)
    docs_path, quarantine_path = f"{out_dir}/catalog", f"{out_dir}/quarantine"
    # Both tables come from one parse of the export.
    with stored(classify_lines(export), "parsed-export") as classified:
        write_table(to_catalog(classified), docs_path, inputs=[export_path], job="export-documents")
        write_table(quarantine(classified), quarantine_path, inputs=[export_path], job="export-quarantine")
    n_lines = export.count()
    n_out = spark.read.parquet(docs_path).count() + spark.read.parquet(quarantine_path).count()
    if n_out != n_lines:
        raise RuntimeError(f"export ingest wrote {n_out} rows for {n_lines} lines")
    return docs_path, quarantine_path


def export_quarantine_summary(export: DataFrame) -> DataFrame:
    """Per export file: lines, blank lines, invalid lines and parsed lines."""
    c = classify_lines(export)
    return c.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "invalid").alias("n_invalid"),
        F.count_if(F.col("status") == "parsed").alias("n_parsed"),
    )


def impact_scores_with_export(catalog: DataFrame, export: DataFrame, denominators: DataFrame) -> DataFrame:
    """Impact scores over the catalog's documents plus every parsed export line.

    Bounds are taken over both sources together.
    """
    parsed = to_catalog(classify_lines(export)).drop("line_id")
    bounds = Bounds.of(catalog.select("scores").unionByName(parsed.select("scores")))
    fields = _scoring_fields()

    def pruned(df: DataFrame) -> DataFrame:
        return df.select(
            "_id", "accession", "database", F.struct(*[F.col(f"additional.{f}").alias(f) for f in fields]).alias("additional")
        )

    docs = metric_documents(catalog, fields).unionByName(pruned(parsed))
    return score_flattened(docs, denominators, bounds)


# Entry points over a folder of tables -------------------------------------------------


def catalog_json_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the JSON export into a catalog table and a quarantine; returns the parsed lines."""
    t = TableFolder(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "catalog_json_ingest")
    docs_path, _ = ingest_export(spark, t.path("catalog_export"), out)
    return ingest_summary(spark.read.parquet(docs_path))


def export_quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed and quarantined line counts per export file."""
    return export_quarantine_summary(TableFolder(spark, tables_dir).export())


def impact_scores_with_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact scores over the catalog plus the parsed export."""
    t = TableFolder(spark, tables_dir)
    return impact_scores_with_export(t.catalog(), t.export(), t.denominators())
