"""Documents: catalog rows with whole-row copies removed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniscore.operators.lookup import grouped_side


def _projection(columns: list[str]) -> list[Column | str]:
    """Top-level columns as they are; ``parent.leaf`` paths rebuilt as a pruned ``parent``
    struct holding only the named leaves, so later ``parent.leaf`` references still work."""
    out: list[Column | str] = []
    nested: dict[str, list[str]] = {}
    for c in columns:
        if "." in c:
            parent, leaf = c.split(".", 1)
            nested.setdefault(parent, []).append(leaf)
        else:
            out.append(c)
    for parent, leaves in nested.items():
        out.append(F.struct(*[F.col(f"{parent}.{leaf}").alias(leaf) for leaf in leaves]).alias(parent))
    return out


def documents(catalog: DataFrame, *columns: str, in_place: bool = False) -> DataFrame:
    """One row per ``_id``, keeping only ``columns`` (all when none are given).

    Rows sharing an ``_id`` are copies of one stored document, so any of them will do.
    Project first: the dedup shuffles only the columns a job reads, and a nested path
    such as ``additional.view_count`` keeps just that field of the struct, so the scan
    reads only it. The aggregation is combined map-side, so a document copied into a
    third of all rows still reaches the shuffle as one row per input split.

    ``in_place`` suits projections with long arrays: as in :func:`whole_documents`, only ids are
    shuffled, for one more scan of that column. The steps that follow then run in the tasks of the scan.
    """
    cols = list(columns)
    if cols and "_id" not in cols:
        cols = ["_id", *cols]
    df = catalog.select(*_projection(cols)) if cols else catalog
    return whole_documents(df) if in_place else df.dropDuplicates(["_id"])


def whole_documents(catalog: DataFrame) -> DataFrame:
    """One row per ``_id`` with all columns, leaving documents without copies where they are.

    The ids held by several rows are found from that column and the rows' places alone. Of each,
    the row that comes first by file name and place in the file stays; all other documents pass
    by a look-up in those few ids. The look-up is broadcast while it is small and a join by ``_id`` beyond that.
    Rows whose place in a file is unknown (other formats than Parquet, or rows made by a plan)
    are deduplicated by a shuffle.
    """
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        rows = catalog.withColumn("__place", F.struct(path.alias("path"), row.alias("row")))
    except AnalysisException:
        return catalog.dropDuplicates(["_id"])
    held = rows.groupBy(F.col("_id").alias("__copied")).agg(F.count("*").alias("n"), F.min("__place").alias("__first"))
    first = grouped_side(held.where("n > 1").drop("n"), "first-copies")
    found = rows.join(first, F.col("_id").eqNullSafe(F.col("__copied")), "left")
    kept = found.where(F.col("__first").isNull() | (F.col("__place") == F.col("__first")))
    return kept.select(*catalog.columns)
