"""Catalog browsing: annotation facets, cross-reference usage, most viewed datasets and
approximate per-database statistics.

Per-value document counts drop repeated values inside a document before exploding and
count with map-side combine, so a value carried by a third of the catalog is summed in
partial aggregates rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from omniscore.functions import clean_count
from omniscore.operators.dedup import documents
from omniscore.plans import duck_sql as _q
from omniscore.sources import TableFolder

FACET_FIELDS = ["omics_type", "species", "tissue", "disease"]
XREF_KINDS = ["ensembl", "uniprot"]

# Relative accuracy of the approximate statistics (see each function).
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.005


def _value_counts(docs: DataFrame, parent: str, fields: list[str], kind_col: str, value_col: str) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(f).alias("k"), F.array_distinct(F.col(f"{parent}.{f}")).alias("v")) for f in fields]
    )
    exploded = docs.select(F.explode(pairs).alias("p")).select(
        F.col("p.k").alias(kind_col), F.explode("p.v").alias(value_col)
    )
    return exploded.where(F.col(value_col).isNotNull()).groupBy(kind_col, value_col).agg(
        F.count("*").alias("n_documents")
    )


def annotation_facets(catalog: DataFrame) -> DataFrame:
    """Documents carrying each exact value of omics type, species, tissue and disease."""
    # Copies share every field, so repeated values are dropped before the dedup shuffle.
    distinct = F.struct(*[F.array_distinct(F.col(f"additional.{f}")).alias(f) for f in FACET_FIELDS])
    docs = documents(catalog.select("_id", distinct.alias("additional")))
    return _value_counts(docs, "additional", FACET_FIELDS, "field", "value")


def xref_usage(catalog: DataFrame) -> DataFrame:
    """Documents referencing each exact Ensembl or UniProt id."""
    distinct = F.struct(*[F.array_distinct(F.col(f"crossReferences.{k}")).alias(k) for k in XREF_KINDS])
    docs = documents(catalog.select("_id", distinct.alias("crossReferences")))
    return _value_counts(docs, "crossReferences", XREF_KINDS, "kind", "xref_id")


def views(first_of: str = "additional.view_count"):
    """Cleaned first view count of a document (0 when absent or malformed)."""
    return clean_count(F.get(F.col(first_of), 0))


def top_datasets_by_views(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed documents per database, ties by accession then ``_id``.

    The row-number filter is applied per task before the shuffle as well as after it.
    """
    # Copies share every field, so the count is cleaned before the dedup shuffles it.
    docs = documents(catalog.select("_id", "accession", "database", views().alias("views")))
    w = Window.partitionBy("database").orderBy(
        F.desc("views"), F.asc_nulls_last("accession"), F.asc_nulls_last("_id")
    )
    ranked = docs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("database", "rank", "_id", "accession", "views")


def approx_view_quantiles(catalog: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of cleaned view counts per database.

    ``percentile_approx`` keeps a mergeable sketch per group; with ``accuracy`` 1000 the
    rank error is at most 0.1% of the group's size.
    """
    docs = documents(catalog.select("_id", "database", views().alias("views"))).select("database", "views")
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return docs.groupBy("database").agg(F.count("*").alias("n_documents"), q.alias("q")).select(
        "database", "n_documents", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_distinct_xrefs(catalog: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact documents and approximate distinct UniProt ids per database.

    Distinct ids come from HyperLogLog++ sketches merged across tasks (about 2% relative
    error); copies of a document cannot change a distinct count, so only the exact
    document count needs distinct ``_id`` values.
    """
    docs = catalog.select("_id", "database", F.col("crossReferences.uniprot").alias("u"))
    n_docs = docs.select("database", "_id").distinct().groupBy("database").agg(F.count("*").alias("n_documents"))
    ids = (
        docs.select("database", F.explode("u").alias("id"))
        .groupBy("database")
        .agg(F.approx_count_distinct("id", rsd).alias("distinct_uniprot"))
    )
    joined = n_docs.join(ids, n_docs["database"].eqNullSafe(ids["database"]), "left")
    return joined.select(
        n_docs["database"], "n_documents", F.coalesce("distinct_uniprot", F.lit(0)).alias("distinct_uniprot")
    )


# Entry points over a folder of tables -------------------------------------------------


def annotation_facets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per annotation value."""
    return annotation_facets(TableFolder(spark, tables_dir).catalog())


def xref_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per cross-reference id."""
    return xref_usage(TableFolder(spark, tables_dir).catalog())


def top_datasets_by_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most viewed documents per database."""
    return top_datasets_by_views(TableFolder(spark, tables_dir).catalog())


def approx_view_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate view-count quantiles per database."""
    return approx_view_quantiles(TableFolder(spark, tables_dir).catalog())


def approx_distinct_xrefs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct UniProt ids per database."""
    return approx_distinct_xrefs(TableFolder(spark, tables_dir).catalog())


# Reference SQL (DuckDB) ---------------------------------------------------------------

ANNOTATION_FACETS_SQL = f"WITH {_q.DOCS} " + " UNION ALL ".join(
    f"SELECT '{f}', v, count(*) FROM (SELECT _id, unnest(list_distinct(additional.{f})) AS v FROM docs) "
    "WHERE v IS NOT NULL GROUP BY v"
    for f in FACET_FIELDS
)
XREF_USAGE_SQL = f"WITH {_q.DOCS} " + " UNION ALL ".join(
    f"SELECT '{k}', v, count(*) FROM (SELECT _id, unnest(list_distinct(crossReferences.{k})) AS v FROM docs) "
    "WHERE v IS NOT NULL GROUP BY v"
    for k in XREF_KINDS
)
TOP_DATASETS_BY_VIEWS_SQL = (
    f"WITH {_q.DOCS}, v AS (SELECT _id, accession, database, {_q.clean('additional.view_count[1]')} AS views "
    "FROM docs), r AS (SELECT database, CAST(row_number() OVER (PARTITION BY database ORDER BY views DESC, "
    "accession NULLS LAST, _id NULLS LAST) AS INTEGER) AS rank, _id, accession, views FROM v) "
    "SELECT * FROM r WHERE rank <= 10"
)
