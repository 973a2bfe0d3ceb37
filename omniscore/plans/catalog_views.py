"""Views of the catalog that the scoring jobs are built from: the metric scan, the
flattenings, the record filters and the count-cleaning steps, each usable on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from omniscore.functions import clean_count, download_scale, last_element, lenient_double, minmax_scale, strict_double
from omniscore.functions.scores import capped_ratio
from omniscore.operators.bounds import Bounds, bound_aggregates, metric_bounds
from omniscore.operators.dedup import documents
from omniscore.operators.flatten import ANNOTATION_COUNT_ARRAYS, METRIC_ARRAYS, flatten, row_multiplicity
from omniscore.plans import duck_sql as _q
from omniscore.plans.scoring import key_order, metric_documents, with_denominators
from omniscore.schema import STORED_SCORE_FIELDS
from omniscore.sources import TableFolder
from omniscore.sources.catalog import metric_projection

KEYS = ["_id", "accession", "database"]
METRIC_FIELDS = [src for src, _ in METRIC_ARRAYS]


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """One row per document with the 13 metric columns used by scoring."""
    return documents(metric_projection(catalog))


def flatten_metrics(catalog: DataFrame) -> DataFrame:
    """One row per combination of elements of the ten metric arrays, as text."""
    docs = metric_documents(catalog, METRIC_FIELDS)
    return flatten(docs, METRIC_ARRAYS, keep=KEYS)


def flatten_annotations(catalog: DataFrame) -> DataFrame:
    """One row per combination of the five annotations and four raw counts, as text."""
    docs = metric_documents(catalog, [src for src, _ in ANNOTATION_COUNT_ARRAYS], in_place=True)
    return flatten(docs, ANNOTATION_COUNT_ARRAYS, keep=KEYS)


def flatten_row_counts(catalog: DataFrame) -> DataFrame:
    """Rows each document yields in the metric flattening and in the report flattening.

    Computed from array sizes, without exploding anything. Copies share every field, so
    the sizes are taken before the dedup, which then shuffles two numbers per document.
    """
    metric = row_multiplicity(METRIC_FIELDS)
    extra = row_multiplicity(["search_domains", "tissue", "disease", "species", "omics_type"])
    return documents(catalog.select(*KEYS, metric.alias("metric_rows"), (metric * extra).alias("report_rows")))


def database_filter(catalog: DataFrame, database: str = "GenoShelf") -> DataFrame:
    """Documents of one source database (exact match); the filter reaches the file scan."""
    return documents(catalog.where(F.col("database") == F.lit(database)), "accession", "database")


def records_with_domains(catalog: DataFrame) -> DataFrame:
    """Documents that carry a ``search_domains`` list (an empty list passes)."""
    rows = catalog.where(F.col("additional.search_domains").isNotNull())
    docs = documents(rows.select(*KEYS, F.size("additional.search_domains").alias("n_tokens")))
    return docs


def records_with_downloads(catalog: DataFrame) -> DataFrame:
    """Documents that carry a ``download_count`` list (an empty list passes)."""
    rows = catalog.where(F.col("additional.download_count").isNotNull())
    return documents(rows.select(*KEYS, F.size("additional.download_count").alias("n_values")))


def catalog_first(catalog: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` documents in key order, ranked from 1.

    Planned as a top-k: each task keeps its own best ``n`` before one small merge.
    """
    top = documents(catalog, "accession", "database").orderBy(*key_order()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*key_order())))


def stored_scores(catalog: DataFrame) -> DataFrame:
    """The five stored score fields of each document, last element as a number.

    Copies share every field, so the numbers are decoded before the dedup, which then
    shuffles five doubles per document instead of five arrays.
    """
    names = ["citation", "reanalysis", "view", "download", "connections"]
    return documents(
        catalog.select(
            *KEYS,
            *[
                lenient_double(last_element(F.col(f"additional.{f}"))).alias(n)
                for f, n in zip(STORED_SCORE_FIELDS, names)
            ],
        )
    )


def clean_counts(catalog: DataFrame) -> DataFrame:
    """Flattened metric rows with the counts as numbers: lenient ints, strict doubles."""
    flat = flatten_metrics(catalog)
    return flat.select(
        "_id",
        clean_count("flatCitationCount").alias("citation"),
        clean_count("flatReanalysisCount").alias("reanalysis"),
        clean_count("flatViewCount").alias("view"),
        strict_double("flatDownloadCount").alias("download"),
        strict_double("flatSearchCount").alias("search"),
    )


def minmax_scores(catalog: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Flattened metric rows with citation, reanalysis, view and download scaled."""
    b = bounds or Bounds.of(catalog)
    flat = flatten_metrics(catalog)
    return flat.select(
        "_id",
        minmax_scale(clean_count("flatCitationCount"), b.lo("citationCount"), b.hi("citationCount")).alias("citation"),
        minmax_scale(clean_count("flatReanalysisCount"), b.lo("reanalysisCount"), b.hi("reanalysisCount")).alias(
            "reanalysis"
        ),
        minmax_scale(clean_count("flatViewCount"), b.lo("viewCount"), b.hi("viewCount")).alias("view"),
        download_scale(strict_double("flatDownloadCount"), b.hi("downloadCount")).alias("download"),
    )


def connection_scores(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Flattened metric rows with the primary type, its denominator and the connections score."""
    docs = with_denominators(metric_documents(catalog, ["omics_type", *METRIC_FIELDS]), denominators)
    flat = flatten(docs, METRIC_ARRAYS, keep=["_id", "primary_type", "denominator"])
    return flat.select(
        "_id",
        "primary_type",
        "denominator",
        capped_ratio(strict_double("flatSearchCount"), F.col("denominator")).alias("connections"),
    )


def metric_bounds_by_database(catalog: DataFrame) -> DataFrame:
    """Bounds of the five numeric scores within each source database.

    ``n_documents`` needs distinct ``_id`` per database, so the two aggregations run over
    one deduplicated, narrow projection; min and max would not need it on their own.
    """
    docs = documents(catalog, "database", "scores")
    return docs.groupBy("database").agg(F.count("*").alias("n_documents"), *bound_aggregates())


# Entry points over a folder of tables -------------------------------------------------


def catalog_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 scoring columns of every document, read with the explicit schema."""
    return catalog_scan(TableFolder(spark, tables_dir).catalog())


def flatten_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of the ten metric arrays' elements, per document."""
    return flatten_metrics(TableFolder(spark, tables_dir).catalog())


def flatten_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of annotation and raw count elements, per document."""
    return flatten_annotations(TableFolder(spark, tables_dir).catalog())


def flatten_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per document in the metric and report flattenings."""
    return flatten_row_counts(TableFolder(spark, tables_dir).catalog())


def database_filter_job(spark: SparkSession, tables_dir: str, database: str = "GenoShelf") -> DataFrame:
    """Documents of one source database."""
    return database_filter(TableFolder(spark, tables_dir).catalog(), database)


def records_with_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a search-domain list."""
    return records_with_domains(TableFolder(spark, tables_dir).catalog())


def records_with_downloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a download-count list."""
    return records_with_downloads(TableFolder(spark, tables_dir).catalog())


def catalog_first_500_job(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """First ``n`` documents in key order."""
    return catalog_first(TableFolder(spark, tables_dir).catalog(), n)


def stored_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored score fields decoded to numbers."""
    return stored_scores(TableFolder(spark, tables_dir).catalog())


def clean_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened counts as numbers."""
    return clean_counts(TableFolder(spark, tables_dir).catalog())


def minmax_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened counts scaled against catalog-wide bounds."""
    return minmax_scores(TableFolder(spark, tables_dir).catalog())


def connection_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened search counts scored against their primary type's denominator."""
    t = TableFolder(spark, tables_dir)
    return connection_scores(t.catalog(), t.denominators())


def metric_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog-wide bounds of the five numeric scores, as one row."""
    return metric_bounds(TableFolder(spark, tables_dir).catalog())


def metric_bounds_by_database_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of the five numeric scores per source database."""
    return metric_bounds_by_database(TableFolder(spark, tables_dir).catalog())


# Reference SQL (DuckDB) ---------------------------------------------------------------

_SCAN_COLS = (
    "_id, accession, database, additional.omics_type AS omics_type, "
    "additional.citation_count AS citationCount, additional.reanalysis_count AS reanalysisCount, "
    "additional.view_count AS viewCount, additional.download_count AS downloadCount, "
    "additional.search_count AS searchCount, additional.citation_count_scaled AS citationCountNormalized, "
    "additional.reanalysis_count_scaled AS reanalysisCountNormalized, "
    "additional.view_count_scaled AS viewCountNormalized, "
    "additional.download_count_scaled AS downloadCountNormalized, "
    "additional.normalized_connections AS searchCountNormalized"
)
CATALOG_SCAN_SQL = f"WITH {_q.DOCS} SELECT {_SCAN_COLS} FROM docs"

_MF, _ML = _q.flatten_ctes("docs", METRIC_ARRAYS)
FLATTEN_METRICS_SQL = f"WITH {_q.DOCS}, {_MF} SELECT _id, accession, database, " + ", ".join(
    flat for _, flat in METRIC_ARRAYS
) + f" FROM {_ML}"

_AF, _AL = _q.flatten_ctes("docs", ANNOTATION_COUNT_ARRAYS)
FLATTEN_ANNOTATIONS_SQL = f"WITH {_q.DOCS}, {_AF} SELECT _id, accession, database, " + ", ".join(
    flat for _, flat in ANNOTATION_COUNT_ARRAYS
) + f" FROM {_AL}"


def _m(field: str) -> str:
    return f"CAST(greatest(1, coalesce(len(additional.{field}), 0)) AS BIGINT)"


_METRIC_ROWS = " * ".join(_m(f) for f in METRIC_FIELDS)
_EXTRA_ROWS = " * ".join(_m(f) for f in ["search_domains", "tissue", "disease", "species", "omics_type"])
FLATTEN_ROW_COUNTS_SQL = (
    f"WITH {_q.DOCS} SELECT _id, accession, database, {_METRIC_ROWS} AS metric_rows, "
    f"({_METRIC_ROWS}) * {_EXTRA_ROWS} AS report_rows FROM docs"
)

DATABASE_FILTER_SQL = f"WITH {_q.DOCS} SELECT _id, accession, database FROM docs WHERE database = 'GenoShelf'"
RECORDS_WITH_DOMAINS_SQL = (
    f"WITH {_q.DOCS} SELECT _id, accession, database, CAST(len(additional.search_domains) AS INTEGER) "
    "FROM docs WHERE additional.search_domains IS NOT NULL"
)
RECORDS_WITH_DOWNLOADS_SQL = (
    f"WITH {_q.DOCS} SELECT _id, accession, database, CAST(len(additional.download_count) AS INTEGER) "
    "FROM docs WHERE additional.download_count IS NOT NULL"
)
CATALOG_FIRST_500_SQL = (
    f"WITH {_q.DOCS} SELECT _id, accession, database, CAST(row_number() OVER "
    "(ORDER BY accession NULLS LAST, database NULLS LAST, _id NULLS LAST) AS INTEGER) AS rank "
    "FROM docs ORDER BY rank LIMIT 500"
)
STORED_SCORES_SQL = f"WITH {_q.DOCS} SELECT _id, accession, database, " + ", ".join(
    f"TRY_CAST(additional.{f}[-1] AS DOUBLE)" for f in STORED_SCORE_FIELDS
) + " FROM docs"
CLEAN_COUNTS_SQL = (
    f"WITH {_q.DOCS}, {_MF} SELECT _id, {_q.clean('flatCitationCount')}, {_q.clean('flatReanalysisCount')}, "
    f"{_q.clean('flatViewCount')}, CAST(flatDownloadCount AS DOUBLE), CAST(flatSearchCount AS DOUBLE) FROM {_ML}"
)
MINMAX_SCORES_SQL = (
    f"WITH {_q.DOCS}, {_q.BOUNDS}, {_MF} SELECT _id, "
    f"{_q.minmax('flatCitationCount', 'citationCount', 'citation')}, "
    f"{_q.minmax('flatReanalysisCount', 'reanalysisCount', 'reanalysis')}, "
    f"{_q.minmax('flatViewCount', 'viewCount', 'view')}, {_q.download('flatDownloadCount')} FROM {_ML}, b"
)
_TF, _TL = _q.flatten_ctes("typed", METRIC_ARRAYS)
CONNECTION_SCORES_SQL = (
    f"WITH {_q.DOCS}, {_q.DENOMS}, typed AS (SELECT docs.*, ({_q.PRIMARY_TYPE}) AS primary_type, "
    f"coalesce(den.d, 0) AS d FROM docs LEFT JOIN den ON den.omics_type = ({_q.PRIMARY_TYPE})), {_TF} "
    f"SELECT _id, primary_type, d, {_q.connections('flatSearchCount', 'd')} FROM {_TL}"
)
METRIC_BOUNDS_SQL = f"WITH {_q.BOUNDS} SELECT * FROM b"
METRIC_BOUNDS_BY_DATABASE_SQL = f"WITH {_q.DOCS} SELECT database, count(*), " + ", ".join(
    f"min(CASE WHEN NOT isnan(scores.{f}) THEN scores.{f} END), max(CASE WHEN NOT isnan(scores.{f}) THEN scores.{f} END)"
    for f in ["citationCount", "reanalysisCount", "viewCount", "downloadCount", "searchCount"]
) + " FROM docs GROUP BY database"
