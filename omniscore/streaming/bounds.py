"""Catalog-wide score bounds kept current while catalog files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omniscore.operators.bounds import bound_aggregates
from omniscore.schema import CATALOG_SCHEMA
from omniscore.sinks import new_run_folder
from omniscore.sources import TableFolder
from omniscore.streaming.snapshots import batch_writer, read_latest, run_to_end


def start_running_bounds(
    spark: SparkSession,
    catalog_path: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream: min and max of each score field over every document seen so far.

    The ten running bounds are the aggregation's state; copies of a document cannot
    move them, so no dedup state is needed. Each micro-batch writes the current bounds.
    """
    reader = spark.readStream.schema(CATALOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(catalog_path).select("scores").agg(*bound_aggregates())
    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_writer(out_root))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def running_metric_bounds_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the bounds stream over the catalog's files to the end; returns the bounds."""
    work = work_dir or new_run_folder(spark, "running_metric_bounds_stream")
    t = TableFolder(spark, tables_dir)
    run_to_end(start_running_bounds(spark, t.stream_path("catalog"), f"{work}/bounds", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/bounds")
