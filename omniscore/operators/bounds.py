"""Catalog-wide bounds of the five numeric scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniscore.schema import SCORE_FIELDS


def _cap(field: str) -> str:
    return field[0].upper() + field[1:]


BOUND_COLUMNS = [f"{side}{_cap(f)}" for f in SCORE_FIELDS for side in ("min", "max")]


def _valid(field: str) -> Column:
    c = F.col(f"scores.{field}")
    # NaN is masked per field: a NaN view count must not drop the document's citations.
    return F.when(~F.isnan(c), c)


def bound_aggregates() -> list[Column]:
    """Min and max of each ``scores`` field, ignoring null and NaN, as ten columns."""
    out = []
    for f in SCORE_FIELDS:
        out.append(F.min(_valid(f)).alias(f"min{_cap(f)}"))
        out.append(F.max(_valid(f)).alias(f"max{_cap(f)}"))
    return out


def metric_bounds(catalog: DataFrame) -> DataFrame:
    """One row of ten bounds over the whole catalog.

    Copies of a document cannot move a minimum or a maximum, so no dedup shuffle is
    needed: one scan of the ``scores`` columns and a single-row aggregate.
    """
    return catalog.select("scores").agg(*bound_aggregates())


@dataclass(frozen=True)
class Bounds:
    """The ten bounds as numbers, so scoring stages see them as literals."""

    values: dict[str, float | None]

    @classmethod
    def of(cls, catalog: DataFrame) -> Bounds:
        row = metric_bounds(catalog).first()
        return cls({k: (None if row[k] is None else float(row[k])) for k in BOUND_COLUMNS})

    def lo(self, field: str) -> float | None:
        return self.values[f"min{_cap(field)}"]

    def hi(self, field: str) -> float | None:
        return self.values[f"max{_cap(field)}"]
