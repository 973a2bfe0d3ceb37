"""Score formulas.

The formulas do not clamp: a count above the catalog maximum scores above 1 and a
count below the minimum scores below 0. A zero or missing divisor gives null rather
than infinity, and a null score leaves a stored field unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(v: float | int | None) -> Column:
    return F.lit(v).cast("double")


def minmax_scale(x: Column | str, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)`` against catalog-wide bounds; null when ``hi == lo``."""
    return F.try_divide(_col(x) - _num(lo), _num(hi) - _num(lo))


def download_scale(x: Column | str, hi: float | None) -> Column:
    """Download score: 0.0 for a missing count, else ``x / hi`` (the minimum is fixed at 0)."""
    x = _col(x)
    return F.when(x.isNull(), F.lit(0.0)).otherwise(F.try_divide(x, _num(hi)))


def capped_ratio(x: Column | str, d: Column | str) -> Column:
    """Connections score of a search count ``x`` against the denominator ``d``.

    0.0 for a missing count, NaN for NaN, 1.0 once ``x >= d`` and ``x / d`` below. A
    type without a denominator has ``d = 0`` and therefore scores 1.0, even at count 0.
    """
    x, d = _col(x), _col(d)
    return (
        F.when(x.isNull(), F.lit(0.0))
        .when(F.isnan(x), x)
        .when(x >= d, F.lit(1.0))
        .otherwise(F.try_divide(x, d.cast("double")))
    )


def primary_type(omics_type: Column | str) -> Column:
    """First omics type of a document: ``'Unknown'`` for an empty list, ``''`` for none."""
    a = _col(omics_type)
    return F.when(a.isNull(), F.lit("")).when(F.size(a) == 0, F.lit("Unknown")).otherwise(F.get(a, 0))


def encode_score(x: Column | str) -> Column:
    """A score as the one-element text array stored in the catalog (e.g. ``['5.0E-4']``)."""
    return F.array(_col(x).cast("string"))
