"""Explicit schemas and field names of the catalog and its side inputs.

The catalog is never schema-inferred: counts are text arrays in ``additional`` and
numbers in ``scores``, and inference over JSON or CSV would guess differently per file.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR_ARRAY = T.ArrayType(T.StringType())

# Fields of the ``additional`` sub-document, all arrays of text.
ANNOTATION_FIELDS = ["omics_type", "species", "tissue", "disease", "search_domains"]
COUNT_FIELDS = ["citation_count", "reanalysis_count", "view_count", "download_count", "search_count"]
STORED_SCORE_FIELDS = [
    "citation_count_scaled",
    "reanalysis_count_scaled",
    "view_count_scaled",
    "download_count_scaled",
    "normalized_connections",
]
ADDITIONAL_FIELDS = ANNOTATION_FIELDS + COUNT_FIELDS + STORED_SCORE_FIELDS

# Numeric copies of the five counts, kept in ``scores``.
SCORE_FIELDS = ["citationCount", "reanalysisCount", "viewCount", "downloadCount", "searchCount"]

# The five metrics in output order, with their count field, stored score field and
# numeric copy.
METRICS = ["citation", "reanalysis", "view", "download", "connections"]
METRIC_COUNT_FIELD = {
    "citation": "citation_count",
    "reanalysis": "reanalysis_count",
    "view": "view_count",
    "download": "download_count",
    "connections": "search_count",
}
METRIC_STORED_FIELD = dict(zip(METRICS, STORED_SCORE_FIELDS))

KEY = ["accession", "database"]

ADDITIONAL_TYPE = T.StructType([T.StructField(f, STR_ARRAY) for f in ADDITIONAL_FIELDS])
XREF_TYPE = T.StructType([T.StructField("ensembl", STR_ARRAY), T.StructField("uniprot", STR_ARRAY)])
SCORES_TYPE = T.StructType([T.StructField(f, T.DoubleType()) for f in SCORE_FIELDS])

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("accession", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("additional", ADDITIONAL_TYPE),
        T.StructField("crossReferences", XREF_TYPE),
        T.StructField("scores", SCORES_TYPE),
    ]
)

# Connectivity deliveries are read as text and cast by name.
CONNECTIVITY_COLUMNS = ["accession", "database", "ajs_connectivity_score"]

# The 27 search domains kept by the domain report's allow-list, sorted by name.
ALLOWED_DOMAINS = [
    "accession", "citations", "coding", "database", "disease", "ec-code", "ensembl", "go",
    "intact", "kegg.compound", "kegg.genes", "kegg.glycan", "kegg.pathway", "kegg.reaction",
    "metabolights", "ncbi", "omics_type", "pubchem.compound", "pubchem.substance", "reactome",
    "reanalysis", "rnacentral", "sgd", "species", "sra", "tissue", "uniprot",
]
