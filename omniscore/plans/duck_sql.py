"""Fragments for the reference SQL kept beside each query.

The reference SQL states what a query returns in plain DuckDB SQL over the same
tables, registered as views under their table names. Tests run it and compare the
rows with the Spark job's. Nothing in the jobs executes it.
"""

from __future__ import annotations

# One row per _id: rows sharing an _id are copies.
DOCS = "docs AS (SELECT DISTINCT ON (_id) * FROM catalog)"

# Catalog-wide bounds of the numeric scores, NaN and null ignored.
BOUNDS = (
    "b AS (SELECT "
    + ", ".join(
        f"min(CASE WHEN NOT isnan(scores.{f}) THEN scores.{f} END) AS min_{f}, "
        f"max(CASE WHEN NOT isnan(scores.{f}) THEN scores.{f} END) AS max_{f}"
        for f in ["citationCount", "reanalysisCount", "viewCount", "downloadCount", "searchCount"]
    )
    + " FROM catalog)"
)

# Denominator per exact omics type, the line with the greatest line_no winning.
DENOMS = (
    "den AS (SELECT omics_type, CAST(arg_max_null(denominator, line_no) AS INTEGER) AS d "
    "FROM omics_denominators WHERE omics_type IS NOT NULL GROUP BY omics_type)"
)

PRIMARY_TYPE = (
    "CASE WHEN additional.omics_type IS NULL THEN '' "
    "WHEN len(additional.omics_type) = 0 THEN 'Unknown' ELSE additional.omics_type[1] END"
)


def decimal(x: str) -> str:
    """Text as a double if it is a decimal number, else null."""
    number = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"CASE WHEN regexp_full_match({x}, '{number}') THEN TRY_CAST({x} AS DOUBLE) END"


def clean(x: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END, 0)"


def flatten_ctes(source: str, arrays: list[tuple[str, str]], prefix: str = "f") -> tuple[str, str]:
    """CTEs exploding ``additional.<field>`` one array per step (so they multiply).

    Returns the CTE text and the name of the last CTE.
    """
    parts, prev = [], source
    for i, (src, flat) in enumerate(arrays):
        name = f"{prefix}{i}"
        a = f"additional.{src}"
        parts.append(
            f"{name} AS (SELECT *, unnest(CASE WHEN len({a}) > 0 THEN {a} ELSE [NULL::VARCHAR] END) AS {flat} FROM {prev})"
        )
        prev = name
    return ", ".join(parts), prev


def minmax(x: str, f: str, name: str) -> str:
    return f"({clean(x)} - b.min_{f}) / nullif(b.max_{f} - b.min_{f}, 0) AS {name}"


def download(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 0.0 ELSE CAST({x} AS DOUBLE) / nullif(b.max_downloadCount, 0) END AS download"


def connections(x: str, d: str) -> str:
    s = f"CAST({x} AS DOUBLE)"
    return (
        f"CASE WHEN {x} IS NULL THEN 0.0 WHEN isnan({s}) THEN {s} WHEN {s} >= {d} THEN 1.0 "
        f"ELSE {s} / nullif({d}, 0) END AS connections"
    )


def score_select(cit: str, rea: str, vie: str, dow: str, sea: str, d: str) -> str:
    """The five score expressions over text counts, bounds ``b`` and denominator ``d``."""
    return ", ".join(
        [
            minmax(cit, "citationCount", "citation"),
            minmax(rea, "reanalysisCount", "reanalysis"),
            minmax(vie, "viewCount", "view"),
            download(dow),
            connections(sea, d),
        ]
    )
