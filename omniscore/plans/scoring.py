"""Impact scores.

Each document's citation, reanalysis and view counts are min-max scaled against
catalog-wide bounds of the numeric ``scores`` copies, its download count is divided by
the largest download count, and its search count is compared with a denominator for
its primary omics type.

Plan shape: one aggregation over ``scores`` yields ten bounds, which the scoring stage
sees as literals. Documents are deduplicated on ``_id`` with only the needed fields,
joined to the (small, broadcast) denominator lookup before flattening, then exploded
and scored in one code-generated stage with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.functions import (
    capped_ratio,
    clean_count,
    download_scale,
    last_element,
    minmax_scale,
    primary_type,
    strict_double,
)
from omniscore.operators.bounds import Bounds
from omniscore.operators.dedup import documents
from omniscore.operators.flatten import METRIC_ARRAYS, flatten
from omniscore.operators.lookup import BROADCAST_ROW_LIMIT, denominator_lookup, lookup_denominator
from omniscore.plans import duck_sql as _q
from omniscore.schema import COUNT_FIELDS, METRICS, STORED_SCORE_FIELDS
from omniscore.sources import TableFolder, read_catalog, read_denominators

SCORE_COLUMNS = ["_id", "accession", "database", *METRICS]


def score_columns(
    citation: Column,
    reanalysis: Column,
    view: Column,
    download: Column,
    search: Column,
    denominator: Column,
    bounds: Bounds,
) -> list[Column]:
    """The five scores of one row of text counts, as named columns."""
    return [
        minmax_scale(clean_count(citation), bounds.lo("citationCount"), bounds.hi("citationCount")).alias("citation"),
        minmax_scale(clean_count(reanalysis), bounds.lo("reanalysisCount"), bounds.hi("reanalysisCount")).alias(
            "reanalysis"
        ),
        minmax_scale(clean_count(view), bounds.lo("viewCount"), bounds.hi("viewCount")).alias("view"),
        download_scale(strict_double(download), bounds.hi("downloadCount")).alias("download"),
        capped_ratio(strict_double(search), denominator).alias("connections"),
    ]


def metric_documents(catalog: DataFrame, fields: list[str], in_place: bool = False) -> DataFrame:
    """Deduplicated documents with key columns and a pruned ``additional`` struct.

    ``in_place`` is that of :func:`documents`.
    """
    pruned = catalog.select(
        "_id",
        "accession",
        "database",
        F.struct(*[F.col(f"additional.{f}").alias(f) for f in fields]).alias("additional"),
    )
    return documents(pruned, in_place=in_place)


def with_denominators(docs: DataFrame, denominators: DataFrame) -> DataFrame:
    """Add ``primary_type`` and its ``denominator`` (0 when unlisted) to each document."""
    typed = docs.withColumn("primary_type", primary_type(F.col("additional.omics_type")))
    return lookup_denominator(typed, denominator_lookup(denominators))


def score_flattened(
    docs: DataFrame,
    denominators: DataFrame,
    bounds: Bounds,
) -> DataFrame:
    """Score every flattened metric row of ``docs`` (one row per document)."""
    typed = with_denominators(docs, denominators)
    flat = flatten(typed, METRIC_ARRAYS, keep=["_id", "accession", "database", "denominator"])
    return flat.select(
        "_id",
        "accession",
        "database",
        *score_columns(
            F.col("flatCitationCount"),
            F.col("flatReanalysisCount"),
            F.col("flatViewCount"),
            F.col("flatDownloadCount"),
            F.col("flatSearchCount"),
            F.col("denominator"),
            bounds,
        ),
    )


def _scoring_fields() -> list[str]:
    return ["omics_type", *COUNT_FIELDS, *STORED_SCORE_FIELDS]


def impact_scores(
    catalog: DataFrame,
    denominators: DataFrame,
    database: str | None = None,
    first_n: int | None = None,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Five impact scores for every flattened metric row of the catalog.

    Bounds always come from the whole catalog. ``database`` keeps one source database
    (exact match); the filter runs before the dedup so it reaches the file scan.
    ``first_n`` scores only the first documents in key order (``accession``,
    ``database``, ``_id``, nulls last): the ids are picked as a top-k over the key
    columns alone, and only those documents are read with their metric arrays, through
    a semi-join whose small side holds at most ``first_n`` ids (broadcast up to the
    lookup row limit).
    """
    bounds = bounds or Bounds.of(catalog)
    rows = catalog if database is None else catalog.where(F.col("database") == F.lit(database))
    if first_n is not None:
        top = documents(rows, "accession", "database").orderBy(*key_order()).limit(first_n).select("_id")
        rows = rows.join(F.broadcast(top) if first_n <= BROADCAST_ROW_LIMIT else top, "_id", "left_semi")
    docs = metric_documents(rows, _scoring_fields())
    return score_flattened(docs, denominators, bounds)


def key_order() -> list[Column]:
    return [F.asc_nulls_last("accession"), F.asc_nulls_last("database"), F.asc_nulls_last("_id")]


def document_score_columns(denominator: Column, bounds: Bounds) -> list[Column]:
    """Scores of a document's last-element row (null for a null or empty array)."""
    a = "additional."
    return score_columns(
        last_element(F.col(a + "citation_count")),
        last_element(F.col(a + "reanalysis_count")),
        last_element(F.col(a + "view_count")),
        last_element(F.col(a + "download_count")),
        last_element(F.col(a + "search_count")),
        denominator,
        bounds,
    )


def document_scores(catalog: DataFrame, denominators: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """One row of five scores per document, from the last element of each count array."""
    return typed_document_scores(catalog, denominators, bounds).drop("primary_type")


def typed_document_scores(catalog: DataFrame, denominators: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """:func:`document_scores` with each document's ``primary_type``."""
    bounds = bounds or Bounds.of(catalog)
    # Copies share every field, so the last count elements and the primary type are
    # taken before the dedup, which then shuffles six strings instead of six arrays.
    slim = catalog.select(
        "_id",
        "accession",
        "database",
        primary_type(F.col("additional.omics_type")).alias("primary_type"),
        *[last_element(F.col(f"additional.{f}")).alias(f) for f in COUNT_FIELDS],
    )
    docs = lookup_denominator(documents(slim), denominator_lookup(denominators))
    counts = [F.col(f) for f in COUNT_FIELDS]
    scores = score_columns(*counts, F.col("denominator"), bounds)
    return docs.select("_id", "accession", "database", *scores, "primary_type")


def impact_scores_from_paths(
    spark: SparkSession,
    catalog_path: str,
    denominators_path: str,
    catalog_format: str = "parquet",
    denominators_format: str = "parquet",
) -> DataFrame:
    """``impact_scores`` over a catalog and a denominator file given by path and format."""
    catalog = read_catalog(spark, catalog_path, catalog_format)
    denominators = read_denominators(spark, denominators_path, denominators_format)
    return impact_scores(catalog, denominators)


# Entry points over a folder of tables -------------------------------------------------


def impact_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five impact scores per flattened metric row of the whole catalog."""
    t = TableFolder(spark, tables_dir)
    return impact_scores_from_paths(spark, t.path("catalog"), t.path("omics_denominators"))


def impact_scores_capped_job(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Impact scores of the first ``n`` documents in key order, bounds from all documents."""
    t = TableFolder(spark, tables_dir)
    return impact_scores(t.catalog(), t.denominators(), first_n=n)


def database_impact_scores_job(spark: SparkSession, tables_dir: str, database: str = "GenoShelf") -> DataFrame:
    """Impact scores of one source database, bounds and denominators catalog-wide."""
    t = TableFolder(spark, tables_dir)
    return impact_scores(t.catalog(), t.denominators(), database=database)


# Reference SQL (DuckDB) ---------------------------------------------------------------

_FLAT, _LAST = _q.flatten_ctes("typed", METRIC_ARRAYS)
_TYPED = (
    f"typed AS (SELECT docs.*, coalesce(den.d, 0) AS d FROM docs "
    f"LEFT JOIN den ON den.omics_type = ({_q.PRIMARY_TYPE}))"
)

IMPACT_SCORES_SQL = (
    f"WITH {_q.DOCS}, {_q.BOUNDS}, {_q.DENOMS}, {_TYPED}, {_FLAT} "
    f"SELECT _id, accession, database, "
    + _q.score_select("flatCitationCount", "flatReanalysisCount", "flatViewCount", "flatDownloadCount", "flatSearchCount", "d")
    + f" FROM {_LAST}, b"
)

DATABASE_IMPACT_SCORES_SQL = f"SELECT * FROM ({IMPACT_SCORES_SQL}) WHERE database = 'GenoShelf'"

IMPACT_SCORES_CAPPED_SQL = IMPACT_SCORES_SQL.replace(
    "docs AS (SELECT DISTINCT ON (_id) * FROM catalog)",
    "docs AS (SELECT * FROM (SELECT DISTINCT ON (_id) * FROM catalog) "
    "ORDER BY accession NULLS LAST, database NULLS LAST, _id NULLS LAST LIMIT 500)",
)

_LAST_ROW = {f: f"additional.{f}[-1]" for f in COUNT_FIELDS}
DOCUMENT_SCORES_SQL = (
    f"WITH {_q.DOCS}, {_q.BOUNDS}, {_q.DENOMS}, {_TYPED} "
    f"SELECT _id, accession, database, "
    + _q.score_select(
        _LAST_ROW["citation_count"],
        _LAST_ROW["reanalysis_count"],
        _LAST_ROW["view_count"],
        _LAST_ROW["download_count"],
        _LAST_ROW["search_count"],
        "d",
    )
    + " FROM typed, b"
)
