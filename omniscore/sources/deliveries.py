"""Side inputs delivered as files: connectivity scores and omics-type denominators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omniscore.operators.lookup import broadcast_if_small

_ROW_BITS = 33  # row ids count the rows of a task in their lowest 33 bits


def _in_file_order(rows: DataFrame) -> DataFrame:
    """``rows`` of text files with a ``line_no`` that grows by file name, then place in the file.

    Spark reads large files first, so its row ids alone do not follow the files' names. Each
    part of a file that one task reads in one go is ranked by name and place; row ids order
    the lines inside a part.
    """
    parts = ["__path", "__start"]
    rows = rows.select(
        "*",
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"),
    )
    rank = F.row_number().over(Window.orderBy("__file", *parts)).cast("long")
    ranked = rows.select("__file", *parts).distinct().select(*parts, rank.alias("__rank"))
    line_no = F.shiftleft("__rank", _ROW_BITS) + F.col("__id") % (1 << _ROW_BITS)
    numbered = rows.join(broadcast_if_small(ranked), parts).withColumn("line_no", line_no)
    if "file_name" not in rows.columns:
        numbered = numbered.withColumn("file_name", F.col("__file"))
    return numbered.drop("__file", "__id", "__rank", *parts)


def read_connectivity(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Connectivity score deliveries with every column as text, chosen later by name.

    For ``fmt='csv'`` the files are read tab-separated with a header and no type
    inference: inference would turn accession ``007`` into 7 and an all-integer score
    column into ints. A delivery without a ``line_no`` column gets one that increases
    with the file's name, then the position in the file, plus that name: the last line of
    the last file wins.
    """
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("sep", "\t")
        opts.setdefault("header", "true")
        opts["inferSchema"] = "false"
    df = spark.read.format(fmt).options(**opts).load(path)
    if "line_no" not in df.columns:
        return _in_file_order(df)
    if "file_name" not in df.columns:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_denominators(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The omics-type denominator file as ``line_no, omics_type, denominator`` text.

    A raw CSV delivery (header, comma-separated) is read as text and its first two
    columns are taken by position. Its ``line_no`` is a sequence that increases with the
    file order (not a dense line count), which is all that "later lines win" needs.
    """
    if fmt == "csv":
        opts = {"header": "true", "inferSchema": "false", **(options or {})}
        raw = spark.read.format("csv").options(**opts).load(path)
        first, second = raw.columns[:2]
        return _in_file_order(raw.select(F.col(first), F.col(second))).select(
            "line_no",
            F.col(first).alias("omics_type"),
            F.col(second).alias("denominator"),
        )
    return spark.read.format(fmt).options(**(options or {})).load(path).select(
        "line_no", "omics_type", "denominator"
    )
