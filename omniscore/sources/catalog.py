"""Catalog scan with an explicit nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omniscore.schema import CATALOG_SCHEMA


def _with_unknown_fields(known: T.StructType, stored: T.StructType) -> T.StructType:
    """``known`` followed by the fields that only ``stored`` has, inside its structs too."""
    found = {f.name: f.dataType for f in stored.fields}
    fields = []
    for f in known.fields:
        both = isinstance(f.dataType, T.StructType) and isinstance(found.get(f.name), T.StructType)
        fields.append(T.StructField(f.name, _with_unknown_fields(f.dataType, found[f.name]) if both else f.dataType))
    names = set(known.names)
    return T.StructType(fields + [f for f in stored.fields if f.name not in names])


def read_catalog(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    keep_unknown_fields: bool = False,
) -> DataFrame:
    """Load the catalog as one row per stored document.

    ``fmt`` is any Spark data source: ``parquet`` and ``orc`` for snapshots, ``json``
    for JSON-lines dumps (read in ``FAILFAST`` mode so a record that does not fit the
    schema stops the job instead of turning into nulls), or a document-store connector
    supplied by the caller. ``keep_unknown_fields`` keeps the stored schema of a
    self-describing format so that a snapshot rewrite loses no field it does not know; for
    JSON the types of unknown fields are found by reading the files once more.
    """
    opts = dict(options or {})
    reader = spark.read.format(fmt)
    if fmt == "json":
        opts.setdefault("mode", "FAILFAST")
    if not (keep_unknown_fields and fmt in ("parquet", "orc")):
        schema = CATALOG_SCHEMA
        if keep_unknown_fields and fmt == "json":
            schema = _with_unknown_fields(schema, spark.read.options(**opts).json(path).schema)
        reader = reader.schema(schema)
    return reader.options(**opts).load(path)


def metric_projection(catalog: DataFrame) -> DataFrame:
    """The 13 metric columns used by scoring, renamed as the scoring code reads them.

    Key, ``omics_type``, the five count arrays and the five stored score arrays. Arrays
    pass through unchanged; a null ``additional`` gives nulls in all of them.
    """
    a = "additional."
    return catalog.select(
        "_id",
        "accession",
        "database",
        F.col(a + "omics_type").alias("omics_type"),
        F.col(a + "citation_count").alias("citationCount"),
        F.col(a + "reanalysis_count").alias("reanalysisCount"),
        F.col(a + "view_count").alias("viewCount"),
        F.col(a + "download_count").alias("downloadCount"),
        F.col(a + "search_count").alias("searchCount"),
        F.col(a + "citation_count_scaled").alias("citationCountNormalized"),
        F.col(a + "reanalysis_count_scaled").alias("reanalysisCountNormalized"),
        F.col(a + "view_count_scaled").alias("viewCountNormalized"),
        F.col(a + "download_count_scaled").alias("downloadCountNormalized"),
        F.col(a + "normalized_connections").alias("searchCountNormalized"),
    )
