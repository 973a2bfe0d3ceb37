"""Flattening of multi-valued document fields into rows.

Chained ``explode_outer`` calls give one row per combination of elements, so a
document yields the product over the arrays of ``max(1, length)`` rows; a null or
empty array contributes a single null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (source field in ``additional``, flat column) for the ten metric arrays.
METRIC_ARRAYS = [
    ("view_count", "flatViewCount"),
    ("search_count", "flatSearchCount"),
    ("reanalysis_count", "flatReanalysisCount"),
    ("citation_count", "flatCitationCount"),
    ("download_count", "flatDownloadCount"),
    ("view_count_scaled", "flatViewCountNormalized"),
    ("normalized_connections", "flatSearchCountNormalized"),
    ("reanalysis_count_scaled", "flatReanalysisCountNormalized"),
    ("citation_count_scaled", "flatCitationCountNormalized"),
    ("download_count_scaled", "flatDownloadCountNormalized"),
]

# The five annotation arrays of the domain report.
ANNOTATION_ARRAYS = [
    ("search_domains", "flatDomain"),
    ("tissue", "flatTissue"),
    ("disease", "flatDisease"),
    ("species", "flatSpecies"),
    ("omics_type", "flatOmicsType"),
]

# Annotations plus the four raw counts other than downloads.
ANNOTATION_COUNT_ARRAYS = ANNOTATION_ARRAYS + [
    ("view_count", "flatViewCount"),
    ("search_count", "flatSearchCount"),
    ("reanalysis_count", "flatReanalysisCount"),
    ("citation_count", "flatCitationCount"),
]

# The domain report flattens all fifteen arrays.
REPORT_ARRAYS = ANNOTATION_ARRAYS + METRIC_ARRAYS


def flatten(docs: DataFrame, arrays: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Explode each ``additional.<field>`` into ``<flat>``, keeping the ``keep`` columns.

    ``docs`` must already hold one row per document. Only the exploded arrays and the
    kept columns travel through the generators.
    """
    keep = list(keep or [])
    out = docs.select(*keep, *[F.col(f"additional.{src}").alias(flat) for src, flat in arrays])
    for _, flat in arrays:
        out = out.withColumn(flat, F.explode_outer(flat))
    return out


def row_multiplicity(arrays: list[str]) -> Column:
    """Rows a document yields when ``additional.<arrays>`` are flattened, as a bigint."""
    m = F.lit(1).cast("bigint")
    for a in arrays:
        m = m * F.greatest(F.lit(1), F.coalesce(F.size(F.col(f"additional.{a}")), F.lit(0))).cast("bigint")
    return m
