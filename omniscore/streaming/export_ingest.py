"""JSON export files ingested as they land."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from omniscore.plans.ingest import ingest_summary
from omniscore.schema import CATALOG_SCHEMA
from omniscore.sinks import new_run_folder, write_table
from omniscore.sinks.snapshot import stored
from omniscore.sources import TableFolder
from omniscore.sources.json_export import classify_lines, quarantine, to_catalog
from omniscore.streaming.snapshots import read_batches, run_to_end

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("doc", T.StringType()),
    ]
)

# Parsed documents as written: the line id, then the catalog columns.
CATALOG_WITH_LINE = T.StructType([T.StructField("line_id", T.LongType()), *CATALOG_SCHEMA.fields])


def export_stream(spark: SparkSession, export_path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(EXPORT_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(export_path)


def start_export_ingest(
    spark: SparkSession,
    export_path: str,
    catalog_out: str,
    quarantine_out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream: each micro-batch's lines are parsed once and split into parsed
    documents under ``catalog_out`` and unparseable lines under ``quarantine_out``.

    The parsed batch is kept in a folder of its own while both tables are written, each into
    its batch's own attempt folder; ``read_batches`` reads one committed attempt per
    batch, so a retried batch never duplicates a line. Progress is kept under
    ``checkpoint``, so a restart neither skips nor repeats a file.
    """
    lines = classify_lines(export_stream(spark, export_path, max_files_per_trigger=max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        with stored(batch, "parsed-lines") as parsed:
            write_table(to_catalog(parsed), f"{catalog_out}/batch_id={batch_id}/attempt={attempt}")
            write_table(quarantine(parsed), f"{quarantine_out}/batch_id={batch_id}/attempt={attempt}")

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (w.trigger(availableNow=True) if available_now else w).start()


def export_ingest_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the export's files as a stream to the end; returns the parsed lines."""
    work = work_dir or new_run_folder(spark, "export_ingest_stream")
    t = TableFolder(spark, tables_dir)
    run_to_end(
        start_export_ingest(
            spark, t.stream_path("catalog_export"), f"{work}/catalog", f"{work}/quarantine", f"{work}/checkpoint"
        )
    )
    return ingest_summary(read_batches(spark, f"{work}/catalog", CATALOG_WITH_LINE))
