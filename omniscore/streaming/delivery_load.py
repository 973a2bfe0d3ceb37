"""Headed tab-separated score deliveries loaded into one table as they arrive.

Every file names its columns in its first line, in an order of its own, so lines are read as
text and taken apart by the header of their own file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omniscore.functions.counts import decimal_number
from omniscore.operators.lookup import broadcast_if_small
from omniscore.schema import CONNECTIVITY_COLUMNS
from omniscore.sinks import write_table
from omniscore.sinks.snapshot import stored
from omniscore.streaming.snapshots import read_batches

LOADED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_line", T.LongType()),
        T.StructField("accession", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _numbered(lines: DataFrame) -> DataFrame:
    """Lines with their ``position`` in their file, from 0 for the header.

    A large file is read in parts by several tasks. ``id`` grows by one a line within a part;
    the lines of the parts before, a row per part, are added.
    """
    part = ["path", "block"]
    sizes = lines.groupBy(*part).agg(F.count("*").alias("lines"), F.min("id").alias("first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*part, (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(broadcast_if_small(starts), part).withColumn("position", F.col("id") + F.col("shift"))


def delivered_rows(lines: DataFrame) -> DataFrame:
    """``file_name, file_line, accession, database, score`` of every data row.

    ``lines`` holds the files' lines: ``value``, ``file_name``, ``path``, ``block`` and ``id``. Keys stay
    as they are written; an empty field is null, and so is a score that is no decimal number.
    A file without one of the columns stops the load with its name.
    """
    numbered = _numbered(lines)
    fields = F.split(F.regexp_replace("value", r"\r\z", ""), "\t", -1)
    headers = numbered.where("position = 0").select("path", fields.alias("names"))
    rows = numbered.where("position > 0").join(broadcast_if_small(headers), "path")
    rows = rows.select("path", "file_name", F.col("position").alias("file_line"), "names", fields.alias("fields"))

    def named(column: str) -> Column:
        place = F.array_position("names", column).cast("int")
        missing = F.raise_error(F.concat(F.lit(f"no column {column} in "), "path")).cast("string")
        return F.when(place == 0, missing).otherwise(F.nullif(F.get("fields", place - 1), F.lit("")))

    accession, database, score = map(named, CONNECTIVITY_COLUMNS)
    columns = [accession.alias("accession"), database.alias("database"), decimal_number(score).alias("score")]
    return rows.select("file_name", "file_line", *columns)


def start_delivery_load(
    spark: SparkSession,
    deliveries_path: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
):
    """Start the stream: each batch of new files is appended to ``table``.

    ``checkpoint`` keeps which files are done. A batch that a stop cut short is loaded again as a
    new attempt, and :func:`read_loaded` reads one finished attempt of each batch, so a restart
    neither skips nor repeats a file.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger)
    meta = [F.col(f"_metadata.{m}").alias(n) for m, n in [("file_name", "file_name"), ("file_path", "path"), ("file_block_start", "block")]]
    lines = reader.load(deliveries_path).select("value", *meta)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Blank lines are no rows.
        filled = batch.where(~F.col("value").isin("", "\r")).withColumn("id", F.monotonically_increasing_id())
        with stored(filled, "delivered-lines") as numbered:
            write_table(delivered_rows(numbered), f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """All rows loaded so far."""
    return read_batches(spark, table, LOADED_SCHEMA)
