"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from omniscore.sinks.snapshot import new_run_folder, remove_made, shuffles_freed

Writer = Callable[[DataFrame, str], DataFrame]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _write(df: DataFrame, path: str) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps then start from files that every executor sees, so a lost executor costs
    only its own tasks, and nothing above this point runs twice. What was shuffled for it is freed.
    """
    return _write(df, new_run_folder(df.sparkSession, job))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Writer]:
    """A ``written`` for the length of a block: the tables it made are removed at the end.

    All work on them must be finished by then, so what the block is for is written by another.
    """
    made: list[str] = []

    def write(df: DataFrame, job: str) -> DataFrame:
        made.append(new_run_folder(spark, job))
        return _write(df, made[-1])

    try:
        with shuffles_freed(spark):
            yield write
    finally:
        for path in made:
            remove_made(spark, path)
