"""A folder holding the catalog and its side inputs as one table each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from omniscore.sources.catalog import read_catalog
from omniscore.sources.deliveries import read_connectivity, read_denominators


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as ``<root>/<name>.<fmt>``: catalog, catalog_export, omics_denominators
    and connectivity_scores."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def stream_path(self, name: str) -> str:
        """A path a file stream source can watch: the table's files, whether the table
        is a single file or a folder of part files."""
        return self.path(name) + "*"

    def catalog(self, keep_unknown_fields: bool = False) -> DataFrame:
        return read_catalog(self.spark, self.path("catalog"), self.fmt, keep_unknown_fields=keep_unknown_fields)

    def denominators(self) -> DataFrame:
        return read_denominators(self.spark, self.path("omics_denominators"), self.fmt)

    def connectivity(self) -> DataFrame:
        return read_connectivity(self.spark, self.path("connectivity_scores"), self.fmt)

    def export(self) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path("catalog_export"))
