"""Documents that share a key merged into one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omniscore.operators.dedup import documents, whole_documents
from omniscore.operators.lookup import grouped_side, not_null_key
from omniscore.plans import duck_sql as _q
from omniscore.schema import KEY
from omniscore.sinks import new_run_folder, write_table
from omniscore.sources import TableFolder, read_catalog


def shared_keys(catalog: DataFrame) -> DataFrame:
    """Keys without nulls that several documents hold, with ``stays``, the greatest ``_id``, and
    ``n_merged``, the number of documents."""
    docs = documents(catalog, *KEY).where(not_null_key(KEY))
    keys = docs.groupBy(*KEY).agg(F.max("_id").alias("stays"), F.count("*").alias("n_merged"))
    return grouped_side(keys.where("n_merged > 1"), "shared-keys")


def _newest(field: T.StructField) -> Column:
    """The value of the newest document that has one; inside a struct, for each of its fields."""

    def newest(value: Column) -> Column:
        # Rows without an order are left out.
        return F.max_by(value, F.when(value.isNotNull(), F.col("_id")))

    if not isinstance(field.dataType, T.StructType):
        return newest(F.col(field.name)).alias(field.name)
    value = F.col(field.name)
    merged = F.struct(*[newest(value[f.name]).alias(f.name) for f in field.dataType.fields])
    return F.when(F.count(value) > 0, merged).alias(field.name)


def consolidate(catalog: DataFrame, shared: DataFrame) -> DataFrame:
    """The catalog with one document for each of the ``shared`` keys.

    The greatest ``_id`` is the newest document and stays. Every field takes its value from the
    newest document where it is not null; arrays are taken whole. Only documents that share
    a key are shuffled, combined map-side, so one key may hold very many.
    """
    docs = whole_documents(catalog)
    fields = [_newest(f) for f in catalog.schema.fields if f.name not in ["_id", *KEY]]
    sharing = docs.join(shared.select(*KEY), KEY, "left_semi")
    merged = sharing.groupBy(*KEY).agg(F.max("_id").alias("_id"), *fields)
    alone = docs.join(shared.select(*KEY), KEY, "left_anti")
    return alone.select(*catalog.columns).unionByName(merged.select(*catalog.columns))


def replaced_ids(catalog: DataFrame, shared: DataFrame) -> DataFrame:
    """``_id`` of every document that was merged into another, and the one that ``stays``."""
    docs = documents(catalog, *KEY).join(shared, KEY)
    return docs.where(F.col("_id") != F.col("stays")).select("_id", "stays")


@dataclass(frozen=True)
class Consolidated:
    """Where a run wrote the new catalog and the table from dropped ids to those that stay."""

    catalog: str
    replaced: str


def consolidated_snapshot(spark: SparkSession, catalog_path: str, out_dir: str, fmt: str = "parquet") -> Consolidated:
    """Write the catalog with one document per key below ``out_dir``; a second run changes nothing."""
    catalog = read_catalog(spark, catalog_path, fmt, keep_unknown_fields=True)
    shared = shared_keys(catalog)
    out = Consolidated(f"{out_dir}/catalog", f"{out_dir}/replaced")
    write_table(replaced_ids(catalog, shared), out.replaced, inputs=[catalog_path], job="consolidated-ids")
    write_table(consolidate(catalog, shared), out.catalog, inputs=[catalog_path], fmt=fmt, job="consolidate-keys")
    return out


def consolidate_catalog_keys_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the consolidated catalog; returns its documents and how many each stands for."""
    t = TableFolder(spark, tables_dir)
    out = consolidated_snapshot(spark, t.path("catalog"), out_dir or new_run_folder(spark, "consolidate_catalog_keys"))
    merged = spark.read.parquet(out.replaced).groupBy(F.col("stays").alias("_id")).agg(F.count("*").alias("others"))
    return spark.read.parquet(out.catalog).join(merged, "_id", "left").select(
        "_id",
        *KEY,
        (F.coalesce("others", F.lit(0)) + 1).alias("n_merged"),
        "name",
        F.col("additional.species").alias("species"),
        F.col("additional.view_count").alias("view_count"),
        F.col("scores.viewCount").alias("score_view"),
    )


# Reference SQL (DuckDB) ---------------------------------------------------------------

_NEWEST = ", ".join(
    f"arg_max({f}, _id) FILTER (WHERE {f} IS NOT NULL)"
    for f in ["name", "additional.species", "additional.view_count", "scores.viewCount"]
)
CONSOLIDATE_CATALOG_KEYS_SQL = (
    f"WITH {_q.DOCS} SELECT max(_id), accession, database, count(*), {_NEWEST} FROM docs "
    "GROUP BY accession, database, CASE WHEN accession IS NULL OR database IS NULL THEN _id END"
)
