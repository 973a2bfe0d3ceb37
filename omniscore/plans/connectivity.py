"""Connectivity deliveries: scan, latest score per key, and how deliveries meet the catalog.

Deliveries are tab-separated files loaded in order; the greatest ``line_no`` is the
latest load. Keys match the catalog exactly, so a lower-case accession or a trailing
space does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.functions.counts import decimal_number
from omniscore.operators.dedup import documents
from omniscore.operators.lookup import grouped_side, latest_per_key, not_null_key
from omniscore.plans import duck_sql as _q
from omniscore.plans.patching import latest_connectivity
from omniscore.schema import KEY
from omniscore.sources import TableFolder

SCORE = "ajs_connectivity_score"


def connectivity_scan(connectivity: DataFrame) -> DataFrame:
    """Key and score of every delivered row, columns chosen by name; unusable scores are null."""
    return connectivity.select("line_no", "accession", "database", decimal_number(SCORE).alias("score"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct non-null document keys. Copies need no dedup: they share their key."""
    return catalog.select(*KEY).where(not_null_key(KEY)).distinct()


def unmatched_connectivity(catalog: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Latest delivered rows whose key matches no catalog document."""
    latest = latest_per_key_rows(connectivity)
    return latest.join(catalog_keys(catalog), KEY, "left_anti")


def latest_per_key_rows(connectivity: DataFrame) -> DataFrame:
    """Key, ``line_no`` and ``file_name`` of the latest row per exact non-null key."""
    return latest_per_key(connectivity, KEY, "line_no", ["file_name"]).select(*KEY, "line_no", "file_name")


def connectivity_conflicts(connectivity: DataFrame) -> DataFrame:
    """Keys delivered more than once with differing values, and the value that wins."""
    value = F.coalesce(decimal_number(SCORE), F.lit(0.0))
    per_key = (
        connectivity.where(not_null_key(KEY))
        .select(*KEY, "line_no", value.alias("value"))
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.max_by("value", "line_no").alias("winning_value"),
        )
    )
    return per_key.where((F.col("n_rows") >= 2) & (F.col("n_values") >= 2))


def patch_match_counts(catalog: DataFrame, connectivity: DataFrame) -> DataFrame:
    """One row: rows read, distinct keys, keys matched and unmatched, rows with a null key,
    and documents an import would patch.

    The delivery rows, the distinct keys and the patched documents each become rows of
    0/1 indicator columns; their union is summed in one aggregation, so every input is
    read once and no subquery or join combines the counts.
    """
    keys = connectivity.where(not_null_key(KEY)).select(*KEY).distinct()
    marked = keys.join(catalog_keys(catalog).withColumn("__hit", F.lit(1)), KEY, "left")
    patched = documents(catalog, *KEY).join(grouped_side(keys, "delivered-keys"), KEY, "left_semi")
    names = ["rows_read", "null_key_rows", "keys", "matched", "patched"]

    def indicators(df: DataFrame, **set_: Column) -> DataFrame:
        return df.select(*[set_.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    rows = indicators(connectivity, rows_read=F.lit(1), null_key_rows=~not_null_key(KEY))
    rows = rows.unionByName(indicators(marked, keys=F.lit(1), matched=F.coalesce(F.col("__hit"), F.lit(0))))
    rows = rows.unionByName(indicators(patched, patched=F.lit(1)))
    t = rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return t.select(
        "rows_read",
        "keys",
        F.col("matched").alias("keys_matched"),
        (F.col("keys") - F.col("matched")).alias("keys_unmatched"),
        "null_key_rows",
        F.col("patched").alias("documents_patched"),
    )


def connectivity_delivery_summary(catalog: DataFrame, connectivity: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct keys, null keys, unusable scores, unmatched keys."""
    per_file = connectivity.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~not_null_key(KEY)).alias("n_null_key"),
        F.count_if(decimal_number(SCORE).isNull()).alias("n_bad_score"),
    )
    file_keys = connectivity.where(not_null_key(KEY)).select("file_name", *KEY).distinct()
    marked = file_keys.join(catalog_keys(catalog).withColumn("__hit", F.lit(True)), KEY, "left")
    per_key = marked.groupBy("file_name").agg(
        F.count("*").alias("n_keys"), F.count_if(F.col("__hit").isNull()).alias("n_unmatched")
    )
    joined = per_file.join(per_key, "file_name", "left")
    return joined.select(
        "file_name",
        "n_rows",
        F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
        "n_null_key",
        "n_bad_score",
        F.coalesce("n_unmatched", F.lit(0)).alias("n_unmatched"),
    )


# Entry points over a folder of tables -------------------------------------------------


def connectivity_tsv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered connectivity rows with the score as a number."""
    return connectivity_scan(TableFolder(spark, tables_dir).connectivity())


def latest_connectivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered score per key, divided by 5."""
    return latest_connectivity(TableFolder(spark, tables_dir).connectivity())


def unmatched_connectivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered keys that match no catalog document."""
    t = TableFolder(spark, tables_dir)
    return unmatched_connectivity(t.catalog(), t.connectivity())


def connectivity_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered several times with different values."""
    return connectivity_conflicts(TableFolder(spark, tables_dir).connectivity())


def patch_match_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How delivered keys meet the catalog, as one row of counts."""
    t = TableFolder(spark, tables_dir)
    return patch_match_counts(t.catalog(), t.connectivity())


def connectivity_delivery_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file counts of rows, keys and problems."""
    t = TableFolder(spark, tables_dir)
    return connectivity_delivery_summary(t.catalog(), t.connectivity())


# Reference SQL (DuckDB) ---------------------------------------------------------------

_NN = "accession IS NOT NULL AND database IS NOT NULL"
_KEYS = f"ck AS (SELECT DISTINCT accession, database FROM catalog WHERE {_NN})"

CONNECTIVITY_TSV_SCAN_SQL = (
    f"SELECT line_no, accession, database, {_q.decimal('ajs_connectivity_score')} FROM connectivity_scores"
)
LATEST_CONNECTIVITY_SQL = (
    "SELECT accession, database, max(line_no), "
    f"coalesce({_q.decimal('arg_max_null(ajs_connectivity_score, line_no)')}, 0.0) / 5.0 "
    f"FROM connectivity_scores WHERE {_NN} GROUP BY accession, database"
)
UNMATCHED_CONNECTIVITY_SQL = (
    f"WITH {_KEYS}, l AS (SELECT accession, database, max(line_no) AS line_no, "
    f"arg_max(file_name, line_no) AS file_name FROM connectivity_scores WHERE {_NN} GROUP BY accession, database) "
    "SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.accession = l.accession "
    "AND ck.database = l.database)"
)
CONNECTIVITY_CONFLICTS_SQL = (
    "WITH v AS (SELECT accession, database, line_no, "
    f"coalesce({_q.decimal('ajs_connectivity_score')}, 0.0) AS value FROM connectivity_scores WHERE {_NN}) "
    "SELECT accession, database, count(*), count(DISTINCT value), arg_max(value, line_no) FROM v "
    "GROUP BY accession, database HAVING count(*) >= 2 AND count(DISTINCT value) >= 2"
)
PATCH_MATCH_COUNTS_SQL = (
    f"WITH {_KEYS}, k AS (SELECT DISTINCT accession, database FROM connectivity_scores WHERE {_NN}), "
    "d AS (SELECT DISTINCT ON (_id) * FROM catalog) SELECT "
    "(SELECT count(*) FROM connectivity_scores), (SELECT count(*) FROM k), "
    "(SELECT count(*) FROM k JOIN ck USING (accession, database)), "
    "(SELECT count(*) FROM k) - (SELECT count(*) FROM k JOIN ck USING (accession, database)), "
    f"(SELECT count(*) FROM connectivity_scores WHERE NOT ({_NN})), "
    "(SELECT count(*) FROM d JOIN k USING (accession, database))"
)
CONNECTIVITY_DELIVERY_SUMMARY_SQL = (
    f"WITH {_KEYS}, fk AS (SELECT DISTINCT file_name, accession, database FROM connectivity_scores WHERE {_NN}) "
    "SELECT f.file_name, count(*), "
    "(SELECT count(*) FROM fk WHERE fk.file_name = f.file_name), "
    f"count(*) FILTER (WHERE NOT ({_NN})), "
    f"count(*) FILTER (WHERE {_q.decimal('ajs_connectivity_score')} IS NULL), "
    "(SELECT count(*) FROM fk WHERE fk.file_name = f.file_name AND NOT EXISTS (SELECT 1 FROM ck "
    "WHERE ck.accession = fk.accession AND ck.database = fk.database)) "
    "FROM connectivity_scores f GROUP BY f.file_name"
)
