"""Merge of exported documents into the catalog.

An exported document replaces the one with the same ``_id`` as a whole, one with a new ``_id`` is
added, and all others stay as they are. Only ids are compared: documents that stay pass from
the old files to the new ones without a shuffle, unless the export holds very many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.operators.dedup import whole_documents
from omniscore.operators.lookup import broadcast_if_small
from omniscore.sinks import write_table
from omniscore.sinks.snapshot import stored
from omniscore.sources import read_catalog
from omniscore.sources.json_export import classify_lines, quarantine, to_catalog, unwrap


def exported_documents(lines: DataFrame) -> DataFrame:
    """The newest document (greatest ``line_id``) of each ``_id`` among classified export lines."""
    docs = to_catalog(lines).where(F.col("_id").isNotNull())
    newest = docs.groupBy("_id").agg(F.max_by(F.struct(*docs.columns), "line_id").alias("d"))
    return newest.select("d.*").drop("line_id")


def changes(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """``_id`` and ``change`` of each incoming document: ``replaced`` if the catalog has its id,
    else ``added``."""
    ids = incoming.select("_id")
    known = catalog.select("_id").join(broadcast_if_small(ids), "_id", "left_semi").distinct()
    change = F.when(F.col("__known").isNotNull(), F.lit("replaced")).otherwise(F.lit("added"))
    return ids.join(known.withColumn("__known", F.lit(True)), "_id", "left").select("_id", change.alias("change"))


def merge_documents(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """The catalog with the ``incoming`` documents (one per ``_id``) in place of its own.

    One row per document with the catalog's columns. Fields that an incoming document lacks are
    null, also those that only the catalog's schema has.
    """
    kept = whole_documents(catalog).join(broadcast_if_small(incoming.select("_id")), "_id", "left_anti")
    merged = kept.unionByName(_with_fields_of(catalog, incoming))
    return merged.select(*catalog.columns)


def _with_fields_of(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """``incoming`` in the catalog's schema."""

    def fitted(value: Column, want, have) -> Column:
        if not hasattr(want, "fields") or not hasattr(have, "fields"):
            return value.cast(want)
        found = {f.name: f.dataType for f in have.fields}
        fields = [
            (fitted(value[f.name], f.dataType, found[f.name]) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))

    have = {f.name: f.dataType for f in incoming.schema.fields}
    columns = [
        fitted(F.col(f.name), f.dataType, have[f.name]) if f.name in have else F.lit(None).cast(f.dataType)
        for f in catalog.schema.fields
    ]
    return incoming.select(*[c.alias(f.name) for c, f in zip(columns, catalog.schema.fields, strict=True)])


@dataclass(frozen=True)
class MergedExport:
    """Where a merge wrote the new catalog, the ids that it replaced or added, and the lines it
    could not use."""

    catalog: str
    changes: str
    quarantine: str

    def documents(self, spark: SparkSession) -> DataFrame:
        """The merged documents with their ``change``: ``replaced``, ``added`` or ``kept``."""
        changed = spark.read.parquet(self.changes)
        docs = spark.read.parquet(self.catalog).join(broadcast_if_small(changed), "_id", "left")
        return docs.withColumn("change", F.coalesce("change", F.lit("kept")))


def merge_export_snapshot(
    spark: SparkSession,
    catalog_path: str,
    export_path: str,
    out_dir: str,
    fmt: str = "parquet",
    export_format: str = "parquet",
) -> MergedExport:
    """Merge the JSON export into the catalog and write the result below ``out_dir``.

    Export lines that do not parse or have no ``_id`` go to the quarantine with file, line number,
    raw text and reason. Merging the same export again changes nothing.
    """
    catalog = read_catalog(spark, catalog_path, fmt, keep_unknown_fields=True)
    lines = classify_lines(spark.read.format(export_format).load(export_path))
    no_id = (F.col("status") == "parsed") & unwrap(F.col("j._id")).isNull()
    lines = lines.withColumn("status", F.when(no_id, F.lit("no_id")).otherwise(F.col("status")))
    out = MergedExport(f"{out_dir}/catalog", f"{out_dir}/changes", f"{out_dir}/quarantine")
    inputs = [catalog_path, export_path]
    with stored(lines, "export-lines") as lines:
        write_table(quarantine(lines), out.quarantine, inputs=inputs, job="merge-export-quarantine")
        with stored(exported_documents(lines), "exported-documents") as incoming:
            write_table(changes(catalog, incoming), out.changes, inputs=inputs, job="merge-export-changes")
            write_table(merge_documents(catalog, incoming), out.catalog, inputs=inputs, fmt=fmt, job="merge-export")
    return out
