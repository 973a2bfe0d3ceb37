"""Documents grouped by shared cross-reference ids.

Two documents are linked when an Ensembl or UniProt id occurs in both; components are
the transitive closure, labelled by their smallest ``_id``. The summary shows how large
each component is, how many databases it spans and which id is shared most inside it,
which points at ids that glue otherwise unrelated datasets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.operators.components import connected_components
from omniscore.operators.dedup import documents
from omniscore.operators.lookup import grouped_side
from omniscore.sinks.snapshot import written_once
from omniscore.sources import TableFolder


def _ids() -> Column:
    """Distinct Ensembl and UniProt ids of a document (empty when it has none)."""
    none = F.array().cast("array<string>")
    return F.array_distinct(
        F.concat(
            F.coalesce(F.col("crossReferences.ensembl"), none),
            F.coalesce(F.col("crossReferences.uniprot"), none),
        )
    )


def linked_documents(catalog: DataFrame) -> DataFrame:
    """One row per document: ``_id, database, ids`` (its distinct cross-reference ids).

    Written once, as components read it several times and the catalog's copies are removed by a shuffle.
    """
    docs = documents(catalog, "database", "crossReferences.ensembl", "crossReferences.uniprot")
    return written_once(docs.select("_id", "database", _ids().alias("ids")), "linked-documents")


def document_components(docs: DataFrame) -> DataFrame:
    """``_id, component`` for the rows of :func:`linked_documents`."""
    # Different already: a document is one row, and its ids are distinct.
    edges = docs.select(F.col("_id").alias("item"), F.explode("ids").alias("key")).where(F.col("key").isNotNull())
    comp = connected_components(docs.select(F.col("_id").alias("item")), edges)
    return comp.select(F.col("item").alias("_id"), "component")


def xref_components(catalog: DataFrame) -> DataFrame:
    """Each document's component (smallest ``_id`` linked to it through shared Ensembl or
    UniProt ids) and the component's size. A document without ids is alone."""
    comp = document_components(linked_documents(catalog))
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(grouped_side(sizes, "component-sizes"), "component").select("_id", "component", "size")


def xref_component_summary(catalog: DataFrame) -> DataFrame:
    """One row per component: ``size``, ``n_databases`` (distinct non-null databases of
    its documents), ``top_xref_id`` (the id held by most of its documents, the smallest
    such id on ties; null when none of them has ids) and ``top_xref_documents``.

    Every step is an aggregation combined map-side (the top id is a ``min_by`` over
    per-id counts), so a component holding a third of the catalog is never gathered
    into one task.
    """
    docs = linked_documents(catalog)
    member = document_components(docs).join(docs, "_id")
    per_comp = member.groupBy("component").agg(
        F.count("*").alias("size"), F.count_distinct("database").alias("n_databases")
    )
    id_counts = (
        member.select("component", F.explode("ids").alias("xref_id"))
        .where(F.col("xref_id").isNotNull())
        .groupBy("component", "xref_id")
        .agg(F.count("*").alias("n"))
    )
    top = id_counts.groupBy("component").agg(
        F.min_by("xref_id", F.struct((-F.col("n")).alias("neg_n"), F.col("xref_id"))).alias("top_xref_id"),
        F.max("n").alias("top_xref_documents"),
    )
    return per_comp.join(top, "component", "left").select(
        "component", "size", "n_databases", "top_xref_id", "top_xref_documents"
    )


def xref_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of documents sharing cross-reference ids."""
    return xref_components(TableFolder(spark, tables_dir).catalog())


def xref_component_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, databases spanned and most shared id of each cross-reference component."""
    return xref_component_summary(TableFolder(spark, tables_dir).catalog())
