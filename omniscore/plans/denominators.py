"""The omics-type denominator file: lookup table, preview, conflicts and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.operators.dedup import documents
from omniscore.operators.lookup import broadcast_if_small, denominator_lookup
from omniscore.plans import duck_sql as _q
from omniscore.functions import primary_type
from omniscore.sources import TableFolder


def vocabulary_preview(denominators: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines of the file in line order, as raw text."""
    return denominators.select("line_no", "omics_type", "denominator").orderBy("line_no").limit(n)


def denominator_conflicts(denominators: DataFrame) -> DataFrame:
    """Omics types listed on several lines: their texts in line order and the winner."""
    lines = F.array_sort(F.collect_list(F.struct("line_no", "denominator")))
    grouped = (
        denominators.where(F.col("omics_type").isNotNull())
        .groupBy("omics_type")
        .agg(
            F.count("*").alias("n_lines"),
            F.transform(lines, lambda x: x["denominator"]).alias("values"),
            F.max_by("denominator", "line_no").alias("winning"),
        )
    )
    return grouped.where(F.col("n_lines") >= 2)


def missing_denominators(catalog: DataFrame, denominators: DataFrame) -> DataFrame:
    """Primary omics types used by documents that have no denominator, with document counts."""
    docs = documents(catalog.select("_id", F.col("additional.omics_type").alias("omics_type")))
    typed = docs.select(primary_type("omics_type").alias("primary_type"))
    listed = broadcast_if_small(
        denominators.where(F.col("omics_type").isNotNull()).select(F.col("omics_type").alias("primary_type")).distinct()
    )
    return typed.join(listed, "primary_type", "left_anti").groupBy("primary_type").agg(F.count("*").alias("n_documents"))


# Entry points over a folder of tables -------------------------------------------------


def denominator_lookup_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Omics type to denominator, later lines replacing earlier ones."""
    return denominator_lookup(TableFolder(spark, tables_dir).denominators())


def vocabulary_preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First lines of the omics vocabulary file."""
    return vocabulary_preview(TableFolder(spark, tables_dir).denominators(), n)


def denominator_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types listed more than once, with the winning value."""
    return denominator_conflicts(TableFolder(spark, tables_dir).denominators())


def missing_denominators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary omics types without a denominator."""
    t = TableFolder(spark, tables_dir)
    return missing_denominators(t.catalog(), t.denominators())


# Reference SQL (DuckDB) ---------------------------------------------------------------

DENOMINATOR_LOOKUP_TABLE_SQL = f"WITH {_q.DENOMS} SELECT * FROM den"
VOCABULARY_PREVIEW_SQL = "SELECT line_no, omics_type, denominator FROM omics_denominators ORDER BY line_no LIMIT 20"
DENOMINATOR_CONFLICTS_SQL = (
    "SELECT omics_type, count(*), list(denominator ORDER BY line_no), arg_max_null(denominator, line_no) "
    "FROM omics_denominators WHERE omics_type IS NOT NULL GROUP BY omics_type HAVING count(*) >= 2"
)
MISSING_DENOMINATORS_SQL = (
    f"WITH {_q.DOCS}, t AS (SELECT ({_q.PRIMARY_TYPE}) AS primary_type FROM docs) "
    "SELECT primary_type, count(*) FROM t WHERE NOT EXISTS (SELECT 1 FROM omics_denominators o "
    "WHERE o.omics_type = t.primary_type) GROUP BY primary_type"
)
