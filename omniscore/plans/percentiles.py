"""Every document's place among those of its omics type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.operators.lookup import grouped_side
from omniscore.operators.running import running_totals
from omniscore.plans import duck_sql as _q
from omniscore.plans.scoring import typed_document_scores
from omniscore.schema import METRICS
from omniscore.sinks.snapshot import written_once
from omniscore.sources import TableFolder


def impact_percentiles(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Per document and metric, the share of documents of its primary type that score at most as
    high. Null where the document has no score; documents without one count nowhere.

    Equal scores are counted first, so only distinct scores are put in order, and documents look
    up the share of theirs.
    """
    docs = typed_document_scores(catalog, denominators)
    scores = [F.when(~F.isnan(m), F.col(m)).alias(m) for m in METRICS]
    docs = written_once(docs.select("_id", "primary_type", *scores), "document-scores")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in METRICS])
    values = docs.select("primary_type", F.inline(pairs)).where(F.col("score").isNotNull())
    counts = values.groupBy("primary_type", "metric", "score").agg(F.count("*").alias("n"))
    counts = running_totals(counts, ["primary_type", "metric"], "score", "n")
    shares = grouped_side(
        counts.select(F.col("primary_type").alias("__type"), "metric", "score", (F.col("running") / F.col("total")).alias("share")),
        "score-shares",
    )
    for m in METRICS:
        own = shares.where(F.col("metric") == m).select("__type", F.col("score").alias("__score"), F.col("share").alias("__share"))
        docs = docs.join(own, F.col("primary_type").eqNullSafe(F.col("__type")) & (F.col(m) == F.col("__score")), "left")
        docs = docs.withColumn(m, F.col("__share")).drop("__type", "__score", "__share")
    return docs


def impact_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of all documents within their omics type."""
    t = TableFolder(spark, tables_dir)
    return impact_percentiles(t.catalog(), t.denominators())


# Reference SQL (DuckDB) ---------------------------------------------------------------

_SCORES = _q.score_select(
    "additional.citation_count[-1]",
    "additional.reanalysis_count[-1]",
    "additional.view_count[-1]",
    "additional.download_count[-1]",
    "additional.search_count[-1]",
    "coalesce(den.d, 0)",
)
IMPACT_PERCENTILES_SQL = (
    f"WITH {_q.DOCS}, {_q.BOUNDS}, {_q.DENOMS}, s AS (SELECT _id, {_q.PRIMARY_TYPE} AS t, {_SCORES} "
    f"FROM docs LEFT JOIN den ON den.omics_type = ({_q.PRIMARY_TYPE}), b) SELECT _id, t, "
    + ", ".join(
        f"CASE WHEN {m} IS NOT NULL AND NOT isnan({m}) THEN "
        f"cume_dist() OVER (PARTITION BY t, {m} IS NULL OR isnan({m}) ORDER BY {m}) END"
        for m in METRICS
    )
    + " FROM s"
)
