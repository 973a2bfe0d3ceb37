"""Running link totals per domain over documents parsed from arriving export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.functions import domain_count, domain_name
from omniscore.sinks import new_run_folder
from omniscore.sources import TableFolder
from omniscore.sources.json_export import classify_lines, to_catalog
from omniscore.streaming.export_ingest import export_stream
from omniscore.streaming.snapshots import batch_writer, read_latest, run_to_end


def start_domain_totals(
    spark: SparkSession,
    export_path: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream: per domain, the running sum of link counts and token count.

    Documents are deduplicated on ``_id`` across the whole stream (the seen ids are
    state), then their tokens are aggregated per domain with the totals as state. Each
    micro-batch writes the current totals.
    """
    docs = to_catalog(classify_lines(export_stream(spark, export_path, max_files_per_trigger=max_files_per_trigger)))
    unique = docs.select("_id", F.col("additional.search_domains").alias("sd")).dropDuplicates(["_id"])
    toks = unique.select(F.explode("sd").alias("token")).where(F.col("token").isNotNull())
    totals = toks.groupBy(domain_name("token").alias("domain")).agg(
        F.sum(domain_count("token")).alias("total"), F.count("*").alias("n_tokens")
    )
    w = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    w = w.foreachBatch(batch_writer(out_root))
    return (w.trigger(availableNow=True) if available_now else w).start()


def domain_totals_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the domain totals stream over the export's files to the end; returns the totals."""
    work = work_dir or new_run_folder(spark, "domain_totals_stream")
    t = TableFolder(spark, tables_dir)
    run_to_end(start_domain_totals(spark, t.stream_path("catalog_export"), f"{work}/totals", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/totals")
