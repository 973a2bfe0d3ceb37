"""Parsing of JSON-lines catalog exports into typed catalog documents.

Export lines use document-store conventions: ``_id`` is ``{"$oid": "..."}``, numbers may
be wrapped as ``{"$numberLong": "7"}``, bare ``NaN`` appears, and counts that are text
in the catalog may be JSON numbers. The lines are parsed with ``from_json`` against a
schema that reads those loosely typed fields as raw JSON text, which is then converted
column-wise; a line that is blank or not one JSON object goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omniscore.schema import ADDITIONAL_TYPE, CATALOG_SCHEMA, SCORE_FIELDS, XREF_TYPE

# Parse schema: like the catalog's, but ``_id`` and the scores are raw JSON text.
PARSE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("accession", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("additional", ADDITIONAL_TYPE),
        T.StructField("crossReferences", XREF_TYPE),
        T.StructField("scores", T.StructType([T.StructField(f, T.StringType()) for f in SCORE_FIELDS])),
    ]
)

_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def unwrap(raw: Column) -> Column:
    """Text of a possibly wrapped value: ``{"$oid": "x"}`` or ``{"$numberLong": "7"}`` give the
    inner text; a bare ``NaN`` (written back quoted) loses its quotes."""
    inner = F.try_element_at(F.map_values(F.from_json(raw, T.MapType(T.StringType(), T.StringType()))), F.lit(1))
    return F.when(raw.startswith("{"), inner).otherwise(F.regexp_replace(raw, r'\A"|"\z', ""))


def parse_line(doc: Column) -> Column:
    """The document of a line that is exactly one JSON object, else null.

    The parser stops after the first value and would not see text behind it, so the line is
    read as the only element of an array. A field of an unexpected type is null.
    """
    elements = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), T.ArrayType(PARSE_SCHEMA), _OPTIONS)
    return F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))


def line_status(doc: Column, parsed: Column) -> Column:
    """``parsed``, ``blank`` or ``invalid`` for one export line."""
    blank = doc.isNull() | doc.rlike(r"\A\s*\z")
    return F.when(blank, F.lit("blank")).when(parsed.isNull(), F.lit("invalid")).otherwise(F.lit("parsed"))


def classify_lines(export: DataFrame) -> DataFrame:
    """Every export line with its ``status`` and, when parsed, the document as ``j``."""
    with_doc = export.select("line_id", "file_name", "line_no", "doc", parse_line(F.col("doc")).alias("j"))
    return with_doc.withColumn("status", line_status(F.col("doc"), F.col("j")))


def to_catalog(classified: DataFrame) -> DataFrame:
    """The parsed lines as catalog documents (catalog columns, typed), plus ``line_id``."""
    j = F.col("j")
    scores = F.struct(*[unwrap(j["scores"][f]).try_cast("double").alias(f) for f in SCORE_FIELDS])
    docs = classified.where(F.col("status") == "parsed").select(
        "line_id",
        unwrap(j["_id"]).alias("_id"),
        j["accession"].alias("accession"),
        j["database"].alias("database"),
        j["name"].alias("name"),
        j["description"].alias("description"),
        j["additional"].alias("additional"),
        j["crossReferences"].alias("crossReferences"),
        F.when(j["scores"].isNotNull(), scores).alias("scores"),
    )
    return docs.select("line_id", *[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields])


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines that did not parse: file, line number, raw text and reason."""
    return classified.where(F.col("status") != "parsed").select(
        "line_id", "file_name", "line_no", F.col("doc").alias("raw_text"), F.col("status").alias("reason")
    )
