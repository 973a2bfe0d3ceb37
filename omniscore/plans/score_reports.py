"""Reports over document-level scores and stored fields.

Document scores are those the refresh job writes: the five formulas applied to the
last element of each count array, with catalog-wide bounds and denominators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.functions import capped_ratio, decimal_number, last_element, lenient_double, primary_type, strict_double
from omniscore.operators.bounds import Bounds
from omniscore.operators.dedup import documents
from omniscore.operators.lookup import denominator_lookup, lookup_denominator
from omniscore.plans import duck_sql as _q
from omniscore.plans.scoring import (
    DOCUMENT_SCORES_SQL as _DOC_SQL,
    IMPACT_SCORES_SQL,
    document_scores,
    impact_scores,
    score_columns,
)
from omniscore.schema import COUNT_FIELDS, METRIC_COUNT_FIELD, METRIC_STORED_FIELD, METRICS, SCORE_FIELDS
from omniscore.sinks import new_run_folder, write_table
from omniscore.sources import TableFolder


def _valid(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def _unpivot(df: DataFrame, keys: list[str], columns: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """One row per key and metric: ``metric`` plus the per-metric columns ``names``."""
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), *[c.alias(n) for c, n in zip(cols, names)]) for m, cols in columns.items()]
    )
    return df.select(*keys, F.inline(entries))


def score_summary_by_database(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Per database: documents, and mean, min and max of each document-level score."""
    scores = document_scores(catalog, denominators)
    aggs = []
    for m in METRICS:
        v = _valid(m)
        aggs += [F.avg(v).alias(f"mean_{m}"), F.min(v).alias(f"min_{m}"), F.max(v).alias(f"max_{m}")]
    return scores.groupBy("database").agg(F.count("*").alias("n_documents"), *aggs)


def score_histograms(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Ten equal bins per document-level score, plus ``below`` and ``above``."""
    scores = document_scores(catalog, denominators)
    long = _unpivot(scores, [], {m: [F.col(m)] for m in METRICS}, ["s"]).where(
        F.col("s").isNotNull() & ~F.isnan("s")
    )
    s = F.col("s")
    bin_ = (
        F.when(s < 0, F.lit("below"))
        .when(s > 1, F.lit("above"))
        .when(s == 1, F.lit("9"))
        .otherwise(F.floor(s * 10).cast("int").cast("string"))
    )
    return long.groupBy("metric", bin_.alias("bin")).agg(F.count("*").alias("n_documents"))


def omics_type_summary(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Per primary omics type: documents, denominator, documents with a search count and
    the mean connections score."""
    # The connections score needs no bounds; copies share every field, so the dedup
    # shuffles two strings per document.
    slim = catalog.select(
        "_id",
        primary_type(F.col("additional.omics_type")).alias("primary_type"),
        last_element("additional.search_count").alias("search"),
    )
    docs = lookup_denominator(documents(slim), denominator_lookup(denominators))
    scored = docs.select(
        "primary_type",
        "denominator",
        F.col("search").isNotNull().alias("has_search"),
        capped_ratio(strict_double("search"), F.col("denominator")).alias("connections"),
    )
    return scored.groupBy("primary_type").agg(
        F.count("*").alias("n_documents"),
        F.first("denominator").alias("denominator"),
        F.count_if("has_search").alias("n_with_search"),
        F.avg(_valid("connections")).alias("mean_connections"),
    )


def score_range_violations(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Per metric over all flattened score rows: rows, nulls, NaN, below 0 and above 1."""
    scores = impact_scores(catalog, denominators)
    long = _unpivot(scores, [], {m: [F.col(m)] for m in METRICS}, ["s"])
    s = F.col("s")
    ok = s.isNotNull() & ~F.isnan(s)
    return long.groupBy("metric").agg(
        F.count("*").alias("n_rows"),
        F.count_if(s.isNull()).alias("n_null"),
        F.count_if(F.coalesce(F.isnan(s), F.lit(False))).alias("n_nan"),
        F.count_if(ok & (s < 0)).alias("n_below"),
        F.count_if(ok & (s > 1)).alias("n_above"),
    )


def stale_stored_scores(catalog: DataFrame, denominators: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Documents and metrics whose stored score differs from the freshly computed one."""
    bounds = Bounds.of(catalog)
    # Copies share every field, so fresh and stored scores are computed before the dedup,
    # which then shuffles ten numbers per document instead of its arrays.
    stored = [
        lenient_double(last_element(f"additional.{METRIC_STORED_FIELD[m]}")).alias(f"stored_{m}") for m in METRICS
    ]
    slim = catalog.select(
        "_id",
        primary_type(F.col("additional.omics_type")).alias("primary_type"),
        *[last_element(F.col(f"additional.{f}")).alias(f) for f in COUNT_FIELDS],
        *stored,
    )
    fresh = score_columns(*[F.col(f) for f in COUNT_FIELDS], F.col("denominator"), bounds)
    with_den = lookup_denominator(slim, denominator_lookup(denominators))
    docs = documents(with_den.select("_id", *fresh, *[f"stored_{m}" for m in METRICS]))
    cols = {m: [F.col(f"stored_{m}"), F.col(m)] for m in METRICS}
    long = _unpivot(docs, ["_id"], cols, ["stored", "fresh"])
    st, fr = F.col("stored"), F.col("fresh")
    differs = F.abs(st - fr) > F.lit(rel_tol) * F.greatest(F.abs(st), F.abs(fr))
    both_nan = F.isnan(st) & F.isnan(fr)
    stale = fr.isNotNull() & (st.isNull() | (~both_nan & (F.isnan(st) | F.isnan(fr) | differs)))
    return long.where(stale).select("_id", "metric", "stored", "fresh")


def metric_store_pairs(catalog: DataFrame) -> DataFrame:
    """Per document and metric: the first text count as a number and its numeric copy.

    ``_id, database, metric, text_value, numeric_value``; unreadable text and a NaN copy
    are null. The text is parsed before the dedup, so only two doubles per metric cross
    the shuffle.
    """
    parsed, cols = [], {}
    for m, sf in zip(METRICS, SCORE_FIELDS):
        name = sf.removesuffix("Count")
        text = decimal_number(F.get(F.col(f"additional.{METRIC_COUNT_FIELD[m]}"), 0))
        num = F.col(f"scores.{sf}")
        parsed += [text.alias(f"t_{name}"), F.when(~F.isnan(num), num).alias(f"n_{name}")]
        cols[name] = [F.col(f"t_{name}"), F.col(f"n_{name}")]
    docs = documents(catalog.select("_id", "database", *parsed))
    return _unpivot(docs, ["_id", "database"], cols, ["text_value", "numeric_value"])


def _mismatch() -> Column:
    t, n = F.col("text_value"), F.col("numeric_value")
    return (t.isNull() != n.isNull()) | (t.isNotNull() & n.isNotNull() & ~t.eqNullSafe(n))


def metric_store_mismatch(catalog: DataFrame) -> DataFrame:
    """Documents and metrics whose first text count disagrees with its numeric copy."""
    return metric_store_pairs(catalog).where(_mismatch()).select("_id", "metric", "text_value", "numeric_value")


def score_drift_by_database(catalog: DataFrame) -> DataFrame:
    """Per database and metric, how far the numeric copies drift from the text counts.

    ``n_documents``: documents of the database; ``n_compared``: documents where both
    sides are numbers (a NaN text count is left out); ``n_mismatch``: documents where
    exactly one side is null or both differ; ``mean_abs_diff`` and ``max_abs_diff``: over
    the compared documents (null when none). Aggregated map-side per database, so a
    database with a large share of the catalog is summed in partial aggregates.
    """
    pairs = metric_store_pairs(catalog)
    t, n = F.col("text_value"), F.col("numeric_value")
    compared = t.isNotNull() & n.isNotNull() & ~F.isnan(t)
    diff = F.when(compared, F.abs(t - n))
    return pairs.groupBy("database", "metric").agg(
        F.count("*").alias("n_documents"),
        F.count_if(compared).alias("n_compared"),
        F.count_if(_mismatch()).alias("n_mismatch"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"),
    )


def write_document_scores(catalog: DataFrame, denominators: DataFrame, out_path: str, inputs: list[str]) -> str:
    """Write one row of five scores per document, partitioned by database.

    Rows are dealt by database before the write, in parts of about the advisory partition
    size: small databases get one file each, and a large one is written by several tasks.
    """
    scores = document_scores(catalog, denominators).hint("rebalance", "database")
    return write_table(scores, out_path, inputs=inputs, partition_by=["database"], job="document-scores")


# Entry points over a folder of tables -------------------------------------------------


def score_summary_by_database_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-database summary of document scores."""
    t = TableFolder(spark, tables_dir)
    return score_summary_by_database(t.catalog(), t.denominators())


def score_histograms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histograms of document scores."""
    t = TableFolder(spark, tables_dir)
    return score_histograms(t.catalog(), t.denominators())


def omics_type_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per primary omics type counts and mean connections score."""
    t = TableFolder(spark, tables_dir)
    return omics_type_summary(t.catalog(), t.denominators())


def score_range_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened scores outside 0 to 1, per metric."""
    t = TableFolder(spark, tables_dir)
    return score_range_violations(t.catalog(), t.denominators())


def stale_stored_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores that a refresh would change."""
    t = TableFolder(spark, tables_dir)
    return stale_stored_scores(t.catalog(), t.denominators())


def score_drift_by_database_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift between text counts and numeric copies, per database and metric."""
    return score_drift_by_database(TableFolder(spark, tables_dir).catalog())


def metric_store_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts that disagree with their numeric copies."""
    return metric_store_mismatch(TableFolder(spark, tables_dir).catalog())


def document_scores_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write document scores partitioned by database and return them."""
    t = TableFolder(spark, tables_dir)
    out = out_path or new_run_folder(spark, "document_scores")
    write_document_scores(t.catalog(), t.denominators(), out, [t.path("catalog"), t.path("omics_denominators")])
    # The database is a folder name; without its type, a name like 007 would be read as a number.
    schema = document_scores(t.catalog(), t.denominators()).schema
    return spark.read.schema(schema).parquet(out).select("_id", "accession", "database", *METRICS)


# Reference SQL (DuckDB) ---------------------------------------------------------------



_DS = f"ds AS ({_DOC_SQL})"
SCORE_SUMMARY_BY_DATABASE_SQL = f"WITH {_DS} SELECT database, count(*), " + ", ".join(
    f"avg(CASE WHEN NOT isnan({m}) THEN {m} END), min(CASE WHEN NOT isnan({m}) THEN {m} END), "
    f"max(CASE WHEN NOT isnan({m}) THEN {m} END)"
    for m in METRICS
) + " FROM ds GROUP BY database"
SCORE_HISTOGRAMS_SQL = (
    f"WITH {_DS}, l AS (" + " UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS s FROM ds" for m in METRICS) + ") "
    "SELECT metric, CASE WHEN s < 0 THEN 'below' WHEN s > 1 THEN 'above' WHEN s = 1 THEN '9' "
    "ELSE CAST(CAST(floor(s * 10) AS INTEGER) AS VARCHAR) END AS bin, count(*) FROM l "
    "WHERE s IS NOT NULL AND NOT isnan(s) GROUP BY ALL"
)
OMICS_TYPE_SUMMARY_SQL = (
    f"WITH {_q.DOCS}, {_q.BOUNDS}, {_q.DENOMS}, t AS (SELECT ({_q.PRIMARY_TYPE}) AS primary_type, "
    "coalesce(den.d, 0) AS d, additional.search_count[-1] AS s FROM docs LEFT JOIN den "
    f"ON den.omics_type = ({_q.PRIMARY_TYPE})), c AS (SELECT primary_type, d, s, {_q.connections('s', 'd')} FROM t) "
    "SELECT primary_type, count(*), any_value(d), count(s), avg(CASE WHEN NOT isnan(connections) THEN connections END) "
    "FROM c GROUP BY primary_type"
)
SCORE_RANGE_VIOLATIONS_SQL = (
    f"WITH s0 AS ({IMPACT_SCORES_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS s FROM s0" for m in METRICS)
    + ") SELECT metric, count(*), count(*) FILTER (WHERE s IS NULL), count(*) FILTER (WHERE isnan(s)), "
    "count(*) FILTER (WHERE NOT isnan(s) AND s < 0), count(*) FILTER (WHERE NOT isnan(s) AND s > 1) FROM l GROUP BY metric"
)
_TEXT = {m: f"nullif(TRY_CAST(additional.{METRIC_COUNT_FIELD[m]}[1] AS DOUBLE), 'NaN'::DOUBLE)" for m in METRICS}
METRIC_STORE_MISMATCH_SQL = f"WITH {_q.DOCS}, l AS (" + " UNION ALL ".join(
    f"SELECT _id, '{sf.removesuffix('Count')}' AS metric, {_TEXT[m]} AS t, "
    f"CASE WHEN NOT isnan(scores.{sf}) THEN scores.{sf} END AS n FROM docs"
    for m, sf in zip(METRICS, SCORE_FIELDS)
) + ") SELECT * FROM l WHERE (t IS NULL) <> (n IS NULL) OR (t IS NOT NULL AND n IS NOT NULL AND t <> n)"
# Per database and metric: documents, compared pairs, mismatches and the absolute drift.
SCORE_DRIFT_BY_DATABASE_SQL = f"WITH {_q.DOCS}, l AS (" + " UNION ALL ".join(
    f"SELECT database, '{sf.removesuffix('Count')}' AS metric, {_TEXT[m]} AS t, "
    f"CASE WHEN NOT isnan(scores.{sf}) THEN scores.{sf} END AS n FROM docs"
    for m, sf in zip(METRICS, SCORE_FIELDS)
) + (
    ") SELECT database, metric, count(*), "
    "count(*) FILTER (WHERE t IS NOT NULL AND n IS NOT NULL AND NOT isnan(t)), "
    "count(*) FILTER (WHERE (t IS NULL) <> (n IS NULL) OR (t IS NOT NULL AND n IS NOT NULL AND t <> n)), "
    "avg(abs(t - n)) FILTER (WHERE t IS NOT NULL AND n IS NOT NULL AND NOT isnan(t)), "
    "max(abs(t - n)) FILTER (WHERE t IS NOT NULL AND n IS NOT NULL AND NOT isnan(t)) "
    "FROM l GROUP BY database, metric"
)
DOCUMENT_SCORES_SQL = _DOC_SQL
STALE_STORED_SCORES_SQL = (
    f"WITH {_DS}, d AS (SELECT DISTINCT ON (_id) * FROM catalog), l AS ("
    + " UNION ALL ".join(
        f"SELECT ds._id, '{m}' AS metric, TRY_CAST(d.additional.{METRIC_STORED_FIELD[m]}[-1] AS DOUBLE) AS stored, "
        f"ds.{m} AS fresh FROM ds JOIN d USING (_id)"
        for m in METRICS
    )
    + ") SELECT * FROM l WHERE fresh IS NOT NULL AND (stored IS NULL OR (NOT (isnan(stored) AND isnan(fresh)) "
    "AND (isnan(stored) OR isnan(fresh) OR abs(stored - fresh) > 1e-9 * greatest(abs(stored), abs(fresh)))))"
)
