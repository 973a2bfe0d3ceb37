"""Omics types brought to the vocabulary's spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.operators.dedup import documents, whole_documents
from omniscore.operators.lookup import grouped_side
from omniscore.operators.patch import set_additional_fields
from omniscore.plans import duck_sql as _q
from omniscore.sinks import new_run_folder, write_table
from omniscore.sources import TableFolder, read_catalog, read_denominators


def _folded(omics_type: Column) -> Column:
    return F.lower(F.trim(omics_type))


def preferred_spellings(vocabulary: DataFrame) -> DataFrame:
    """``folded`` and ``preferred``: of the spellings that differ only in case and outer spaces, the
    one listed first."""
    listed = vocabulary.where(F.col("omics_type").isNotNull())
    return listed.groupBy(_folded(F.col("omics_type")).alias("folded")).agg(F.min_by("omics_type", "line_no").alias("preferred"))


def respelled(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``docs`` with preferred spellings in ``additional.omics_type``, and ``n_changed``, the number
    of its elements whose text changed.

    Every distinct list of types is rewritten once and documents look theirs up, so no
    document is taken apart. Elements that the vocabulary lacks, nulls and the order stay.
    """
    types = docs.select(F.col("additional.omics_type").alias("types")).distinct()
    elements = types.select("types", F.posexplode("types").alias("place", "element"))
    found = elements.join(preferred_spellings(vocabulary), _folded(F.col("element")) == F.col("folded"), "left")
    new = F.coalesce("preferred", "element")
    found = found.select("types", F.struct("place", new.alias("new"), (new != F.col("element")).alias("differs")).alias("e"))
    lists = found.groupBy("types").agg(F.sort_array(F.collect_list("e")).alias("e"))
    changed = F.size(F.filter("e", lambda e: F.coalesce(e["differs"], F.lit(False))))
    lists = lists.select(F.col("types").alias("__old"), F.col("e.new").alias("__types"), changed.alias("n_changed")).where("n_changed > 0")
    joined = docs.join(grouped_side(lists, "omics-type-lists"), F.col("additional.omics_type") == F.col("__old"), "left")
    out = set_additional_fields(joined, {"omics_type": F.col("__types")}, where=F.col("n_changed").isNotNull())
    return out.select(*docs.columns, F.coalesce("n_changed", F.lit(0)).alias("n_changed"))


def respelled_snapshot(
    spark: SparkSession, catalog_path: str, vocabulary_path: str, out_path: str, fmt: str = "parquet", vocabulary_format: str = "parquet"
) -> str:
    """Write the catalog with preferred spellings and all other fields unchanged to ``out_path``."""
    catalog = read_catalog(spark, catalog_path, fmt, keep_unknown_fields=True)
    new = respelled(whole_documents(catalog), read_denominators(spark, vocabulary_path, vocabulary_format))
    inputs = [catalog_path, vocabulary_path]
    return write_table(new.drop("n_changed"), out_path, inputs=inputs, fmt=fmt, job="respell-omics-types")


def update_omics_vocabulary_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the respelled catalog; returns each document's omics types and how many changed."""
    t = TableFolder(spark, tables_dir)
    out = out_path or new_run_folder(spark, "update_omics_vocabulary")
    respelled_snapshot(spark, t.path("catalog"), t.path("omics_denominators"), out)
    docs = documents(t.catalog(), "accession", "database", "additional.omics_type")
    changed = respelled(docs, t.denominators()).select("_id", "n_changed")
    new = spark.read.parquet(out).select("_id", "accession", "database", F.col("additional.omics_type").alias("omics_type"))
    return new.join(changed, "_id")


# Reference SQL (DuckDB) ---------------------------------------------------------------

UPDATE_OMICS_VOCABULARY_SQL = (
    f"WITH {_q.DOCS}, v AS (SELECT lower(trim(omics_type)) AS k, arg_min(omics_type, line_no) AS p "
    "FROM omics_denominators WHERE omics_type IS NOT NULL GROUP BY k), "
    "m AS (SELECT map(list(k), list(p)) AS m FROM v), "
    "n AS (SELECT _id, accession, database, additional.omics_type AS old, "
    "list_transform(additional.omics_type, lambda x: coalesce(m.m[lower(trim(x))], x)) AS new FROM docs, m) "
    "SELECT _id, accession, database, new, coalesce(len(list_filter(list_zip(old, new), "
    "lambda z: z[1] IS DISTINCT FROM z[2])), 0) FROM n"
)
