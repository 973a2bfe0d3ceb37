"""Snapshot writers.

Catalog files are immutable: an update writes a whole new snapshot next to the old
one. Overwriting a path that is being read would delete the input before the job has
finished reading it, so every writer refuses a target that overlaps an input.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from omniscore import __version__


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When the
    session names none, a local session uses its SQL warehouse folder; on a cluster that may
    be a folder of one machine, so there the setting is required. The context is pointed at
    the folder so that ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root; never reused."""
    return f"{checkpoint_root(spark)}/omniscore/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Each query run in this block removes its shuffle files when it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage, so
    a job of many steps holds the files of all of them at once. For steps whose result is
    written and read back: nothing reads their shuffle files again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back."""
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` kept in a folder of its own under the checkpoint root for the length of a block.

    The block must finish all work on it; the folder, made here, is removed at its end.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_made(df.sparkSession, path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a table that the calling job itself wrote to a folder of its own."""
    made, files = _path_and_files(spark, path)
    files.delete(made, True)


def _norm(p: str) -> str:
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p.rstrip("/*")


def _overlaps(target: str, inputs: list[str]) -> bool:
    t = _norm(target)
    for i in inputs:
        s = _norm(i)
        if t == s or t.startswith(s + "/") or s.startswith(t + "/"):
            return True
    return False


def _path_and_files(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, files = _path_and_files(spark, path)
    return files.exists(p)


def _names(spark: SparkSession, path: str) -> list[str]:
    p, files = _path_and_files(spark, path)
    return [f.getPath().getName() for f in files.listStatus(p)] if files.exists(p) else []


INPUTS_MARK = "_inputs-"


def _inputs_mark(df: DataFrame, inputs: list[str], job: str) -> str:
    """Name of the empty file that tells how a table was made: the library's version, the job with
    its settings, the columns, and the path, size and time of change of each input."""
    made_from = [__version__, job, df.schema.simpleString()]
    for path in sorted(inputs):
        p, files = _path_and_files(df.sparkSession, path)
        for f in files.globStatus(p) or []:
            size = files.getContentSummary(f.getPath()).getLength()
            made_from.append(f"{f.getPath()} {size} {f.getModificationTime()}")
    return INPUTS_MARK + hashlib.sha256("\n".join(made_from).encode()).hexdigest()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write finished (``_SUCCESS`` marker)."""
    return _exists(spark, path.rstrip("/") + "/_SUCCESS")


def already_written(df: DataFrame, path: str, inputs: list[str], job: str) -> bool:
    """True when ``path`` holds a finished table that the same ``job`` made from the same inputs.

    Raises when it holds any other finished table, so new rows are never silently ignored. That
    is always so without a name of the job or without inputs.
    """
    if not is_committed(df.sparkSession, path):
        return False
    marks = [n for n in _names(df.sparkSession, path) if n.startswith(INPUTS_MARK)]
    if not (inputs and job) or marks != [_inputs_mark(df, inputs, job)]:
        raise FileExistsError(f"{path!r} already holds a table that was made in another way; write to a new path")
    return True


def write_table(
    df: DataFrame,
    path: str,
    inputs: list[str] = (),
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    job: str = "",
) -> str:
    """Write ``df`` as a new table at ``path`` and return the path.

    * A target that equals, contains or sits inside an input path is refused.
    * A target that already holds a finished table which the same ``job`` made from the same,
      unchanged ``inputs`` is left as it is: writing it again would yield the same table. Any
      other finished table at the target is an error. ``job`` names what ``df`` is, with all
      settings that decide its rows; leave it out when these cannot be told.
    * A target that holds only what a stopped run left before its commit is written to; Spark
      clears its ``_temporary`` folder when the new run commits.
    * Otherwise the write fails if anything is at the target, so files of a half-finished
      commit are never mixed with a new attempt; rerun into a new path.

    Spark's commit protocol makes the table visible only when every task succeeded, and
    lost executors only cause their tasks to be retried.
    """
    if _overlaps(path, list(inputs)):
        raise ValueError(f"refusing to write {path!r}: it overlaps an input of the same job")
    spark = df.sparkSession
    if already_written(df, path, inputs, job):
        return path
    unfinished = all(n == "_temporary" or n.startswith(INPUTS_MARK) for n in _names(spark, path))
    if not unfinished:
        raise FileExistsError(f"{path!r} holds files of an unfinished commit or of something else; write to a new path")
    if inputs:
        mark, files = _path_and_files(spark, f"{path.rstrip('/')}/{_inputs_mark(df, inputs, job)}")
        files.create(mark, True).close()
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


EDITION = "edition="

# Quotes are doubled inside quoted text, so line breaks, quotes, separators and backslashes stay.
# Spaces around a value are part of it.
_CSV = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    single_file: bool = False,
    inputs: list[str] = (),
    replace: bool = False,
) -> str:
    """Write a report with a header row.

    ``single_file`` moves the finished rows into one task right before the write
    (``repartition(1)`` keeps the aggregation above it parallel); leave it off for large
    reports, which are then written by many tasks.

    With ``replace`` the report becomes a new numbered edition below ``path``, and
    :func:`read_report` takes the newest finished one. So readers always see a whole report, and
    the earlier one stays until somebody clears it away.
    """
    if single_file:
        df = df.repartition(1)
    if _overlaps(path, list(inputs)):
        raise ValueError(f"refusing to write {path!r}: it overlaps an input of the same job")
    target = path
    if replace:
        names = _names(df.sparkSession, path)
        if any(not n.startswith((EDITION, ".", "_")) for n in names):
            raise FileExistsError(f"{path!r} holds something else than editions of a report")
        newest = max((int(n.removeprefix(EDITION)) for n in names if n.startswith(EDITION)), default=0)
        target = f"{path.rstrip('/')}/{EDITION}{newest + 1}"
    writer = df.write.format(fmt).mode("errorifexists")
    if fmt == "csv":
        writer = writer.options(**{k: v for k, v in _CSV.items() if k != "multiLine"})
    writer.save(target)
    return path


def read_report(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> DataFrame:
    """The report at ``path``, or its newest finished edition, with all text as it was written.

    A null and an empty text both read as null.
    """
    editions = [int(n.removeprefix(EDITION)) for n in _names(spark, path) if n.startswith(EDITION)]
    finished = [e for e in editions if is_committed(spark, f"{path.rstrip('/')}/{EDITION}{e}")]
    if editions and not finished:
        raise FileNotFoundError(f"no finished report at {path!r}")
    if finished:
        path = f"{path.rstrip('/')}/{EDITION}{max(finished)}"
    return spark.read.format(fmt).schema(schema).options(**(_CSV if fmt == "csv" else {})).load(path)
