"""Search-domain links: token parsing, link totals and the domain report.

A document's ``additional.search_domains`` holds tokens ``domain~count``. The domain
is the text before the first ``~`` (the whole token without one) and the count the
text up to any second ``~`` as a number; text is not trimmed or case-folded.

Totals are aggregated per document first and then per database, both combined
map-side, so a database or domain holding a large share of the tokens never meets one
task whole. The report flattens the annotation and metric arrays and totals the link
counts of each group of their values by domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from omniscore.functions import domain_count, domain_name
from omniscore.operators.dedup import documents
from omniscore.operators.flatten import ANNOTATION_ARRAYS, REPORT_ARRAYS, flatten, row_multiplicity
from omniscore.operators.lookup import broadcast_if_small
from omniscore.plans import duck_sql as _q
from omniscore.plans.scoring import metric_documents
from omniscore.schema import ALLOWED_DOMAINS, KEY
from omniscore.sinks import new_run_folder, read_report, write_report
from omniscore.sinks.snapshot import written_once
from omniscore.sources import TableFolder

# The 16 key columns of a domain report row.
REPORT_KEYS = [
    "accession",
    "database",
    "flatOmicsType",
    "flatTissue",
    "flatDisease",
    "flatSpecies",
    "flatCitationCount",
    "flatReanalysisCount",
    "flatViewCount",
    "flatDownloadCount",
    "flatSearchCount",
    "flatCitationCountNormalized",
    "flatReanalysisCountNormalized",
    "flatViewCountNormalized",
    "flatDownloadCountNormalized",
    "flatSearchCountNormalized",
]


def tokens(catalog: DataFrame) -> DataFrame:
    """One row per non-null search-domain token of each document: ``_id, database,
    domain, count, token``."""
    docs = documents(catalog.select("_id", "database", F.col("additional.search_domains").alias("sd")))
    t = docs.select("_id", "database", F.explode("sd").alias("token")).where(F.col("token").isNotNull())
    return t.select("_id", "database", domain_name("token").alias("domain"), domain_count("token").alias("count"), "token")


def domain_tokens(catalog: DataFrame) -> DataFrame:
    """Annotation rows with each search-domain token split into name and count."""
    docs = metric_documents(catalog, [src for src, _ in ANNOTATION_ARRAYS], in_place=True)
    flat = flatten(docs, ANNOTATION_ARRAYS, keep=["_id", "accession", "database"])
    return flat.select(
        "_id",
        "accession",
        "database",
        "flatTissue",
        "flatDisease",
        "flatSpecies",
        "flatOmicsType",
        domain_name("flatDomain").alias("finalDomain"),
        domain_count("flatDomain").alias("domainCount"),
    )


def domain_link_counts(catalog: DataFrame) -> DataFrame:
    """Per document and domain: total link count (null if no count is usable) and tokens."""
    return tokens(catalog).groupBy("_id", "domain").agg(F.sum("count").alias("total"), F.count("*").alias("n_tokens"))


def domain_totals_by_database(catalog: DataFrame) -> DataFrame:
    """Per database and domain: total link count and number of linking documents."""
    per_doc = tokens(catalog).groupBy("_id", "database", "domain").agg(F.sum("count").alias("total"))
    return per_doc.groupBy("database", "domain").agg(F.sum("total").alias("total"), F.count("*").alias("n_documents"))


def top_domains_per_database(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` domains with the largest total per database (ties by domain name).

    The rank filter is applied inside each task before the shuffle, so a database with
    very many domains still sends only ``k`` rows per task.
    """
    totals = domain_totals_by_database(catalog).where(F.col("total").isNotNull())
    w = Window.partitionBy("database").orderBy(F.desc("total"), F.asc("domain"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("database", "rank", "domain", "total")


def domain_token_errors(catalog: DataFrame) -> DataFrame:
    """Malformed tokens per database and kind: ``no_separator``, ``bad_count``, ``extra_part``."""
    t = tokens(catalog)
    has_sep = F.col("token").contains("~")
    kinds = F.array_compact(
        F.array(
            F.when(~has_sep, F.lit("no_separator")),
            F.when(has_sep & domain_count("token").isNull(), F.lit("bad_count")),
            F.when(F.size(F.split("token", "~")) > 2, F.lit("extra_part")),
        )
    )
    return (
        t.select("database", F.explode(kinds).alias("kind"))
        .groupBy("database", "kind")
        .agg(F.count("*").alias("n_tokens"))
    )


def domain_share(catalog: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Share of each domain among all tokens, for domains at or above ``min_share``.

    Counts are exact (grouped and combined map-side); the threshold keeps the list to
    the common domains, at most ``1 / min_share`` rows.
    """
    counts = tokens(catalog).groupBy("domain").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select("domain", (F.col("n") / total).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def report_rows(catalog: DataFrame) -> DataFrame:
    """The report flattening: all fifteen arrays exploded, tokens split."""
    docs = metric_documents(catalog, [src for src, _ in REPORT_ARRAYS])
    flat = flatten(docs, REPORT_ARRAYS, keep=["_id", "accession", "database"])
    return flat.withColumn("finalDomain", domain_name("flatDomain")).withColumn(
        "domainCount", domain_count("flatDomain")
    ).drop("flatDomain")


def domain_report(catalog: DataFrame) -> DataFrame:
    """Summed link counts per group of the 16 key values and domain.

    Returns the keys, ``domain`` and ``total``. A group without any domain has one row, with
    both null.
    """
    totals = report_rows(catalog).groupBy(*REPORT_KEYS, F.col("finalDomain").alias("domain"))
    totals = totals.agg(F.sum("domainCount").alias("total"))
    named = F.count("domain").over(Window.partitionBy(*REPORT_KEYS))
    totals = totals.withColumn("__named", named)
    return totals.where(F.col("domain").isNotNull() | (F.col("__named") == 0)).drop("__named")


def domain_column(name: str) -> str:
    """A domain's column in the wide report; one named like a key column gets a prefix."""
    return f"domain_{name}" if name in REPORT_KEYS else name


def wide_domain_report(catalog: DataFrame, allowed: list[str] = ALLOWED_DOMAINS) -> DataFrame:
    """One row per group of the 16 key values that has an allowed domain, and one column of
    summed link counts per allowed domain.

    A document's tokens are summed by domain before its other arrays are flattened, so they
    add columns and not rows.
    """
    names = sorted(allowed)
    docs = metric_documents(catalog, [src for src, _ in REPORT_ARRAYS])
    found = F.col("additional.search_domains")
    docs = docs.where(F.exists(found, lambda t: F.coalesce(domain_name(t).isin(names), F.lit(False))))

    def total(name: str) -> Column:
        counts = F.transform(F.filter(found, lambda t: domain_name(t) == name), domain_count)
        add = lambda s, x: F.coalesce(s + x, s, x)
        return F.aggregate(counts, F.lit(None).cast("double"), add)

    sums = [f"__total_{k}" for k in range(len(names))]
    docs = docs.withColumns({c: total(n) for c, n in zip(sums, names)})
    others = [a for a in REPORT_ARRAYS if a[0] != "search_domains"]
    rows = flatten(docs, others, keep=["accession", "database", *sums])
    return rows.groupBy(*REPORT_KEYS).agg(*[F.sum(c).alias(domain_column(n)) for c, n in zip(sums, names)])


def domain_report_export(
    catalog: DataFrame, out_path: str, allowed: list[str] = ALLOWED_DOMAINS, single_file: bool = False
) -> tuple[str, int]:
    """Write the allow-listed report with a header and return its path and row count.

    The rows are counted while they are written, not by a second run of the plan. A report
    at the same path is replaced.
    """
    report = wide_domain_report(catalog, allowed)
    obs = Observation("report")
    write_report(report.observe(obs, F.count(F.lit(1)).alias("rows")), out_path, single_file=single_file, replace=True)
    return out_path, obs.get["rows"]


def report_row_counts(catalog: DataFrame, allowed: list[str] = ALLOWED_DOMAINS) -> DataFrame:
    """Row counts along the report: flattened rows, allowed rows, report rows with and
    without the allow-list.

    A document's rows are the product of its arrays' lengths, and its groups that of their
    distinct elements. Only documents that share their key, and so may share groups, are
    flattened.
    """
    others = [a for a in REPORT_ARRAYS if a[0] != "search_domains"]
    tokens = F.filter("additional.search_domains", lambda t: domain_name(t).isin(allowed))
    n_allowed = F.coalesce(F.size(tokens), F.lit(0))
    rows = row_multiplicity([src for src, _ in others])
    distinct = F.struct(*[F.array_distinct(f"additional.{src}").alias(src) for src, _ in others]).alias("additional")
    docs = catalog.select("_id", *KEY, row_multiplicity(["search_domains"]).alias("tokens"), n_allowed.alias("allowed"), rows.alias("rows"), distinct)
    groups = row_multiplicity([src for src, _ in others])
    sized = documents(docs.select("_id", *KEY, "tokens", "allowed", "rows", groups.alias("groups")))

    total = lambda c: F.sum(c).cast("long")
    per_key = sized.groupBy(*KEY).agg(
        F.count("*").alias("documents"),
        total(F.col("tokens") * F.col("rows")).alias("flattened_rows"),
        total(F.col("allowed") * F.col("rows")).alias("allowed_rows"),
        total(F.when(F.col("allowed") > 0, F.col("groups")).otherwise(0)).alias("report_rows"),
        total("groups").alias("unfiltered_report_rows"),
    )
    per_key = written_once(per_key, "report-keys")
    alone = F.col("documents") == 1
    counted = per_key.select(
        "flattened_rows",
        "allowed_rows",
        F.when(alone, F.col("report_rows")).otherwise(0).alias("report_rows"),
        F.when(alone, F.col("unfiltered_report_rows")).otherwise(0).alias("unfiltered_report_rows"),
    )
    shared = broadcast_if_small(per_key.where(~alone).select(*[F.col(k).alias(f"__{k}") for k in KEY]))
    same_key = F.col(KEY[0]).eqNullSafe(F.col(f"__{KEY[0]}")) & F.col(KEY[1]).eqNullSafe(F.col(f"__{KEY[1]}"))
    sharing = documents(docs.join(shared, same_key, "left_semi").select("_id", *KEY, "allowed", "additional"))
    met = flatten(sharing, others, keep=[*KEY, "allowed"]).groupBy(*REPORT_KEYS).agg(F.max("allowed").alias("allowed"))
    none = F.lit(0).cast("long")
    met = met.select(none.alias("flattened_rows"), none.alias("allowed_rows"), (F.col("allowed") > 0).cast("long").alias("report_rows"), F.lit(1).cast("long").alias("unfiltered_report_rows"))
    counted = counted.unionByName(met)
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted.columns])


# Entry points over a folder of tables -------------------------------------------------


def domain_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotation rows with split search-domain tokens."""
    return domain_tokens(TableFolder(spark, tables_dir).catalog())


def domain_link_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link totals per document and domain."""
    return domain_link_counts(TableFolder(spark, tables_dir).catalog())


def domain_totals_by_database_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link totals and linking documents per database and domain."""
    return domain_totals_by_database(TableFolder(spark, tables_dir).catalog())


def top_domains_per_database_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest domains per database."""
    return top_domains_per_database(TableFolder(spark, tables_dir).catalog())


def domain_token_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed search-domain tokens per database and kind."""
    return domain_token_errors(TableFolder(spark, tables_dir).catalog())


def approx_domain_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the common domains among all tokens."""
    return domain_share(TableFolder(spark, tables_dir).catalog())


def domain_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain report over every domain found, one row per group and domain."""
    return domain_report(TableFolder(spark, tables_dir).catalog())


def domain_report_export_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the allow-listed domain report as CSV and return the written rows."""
    t = TableFolder(spark, tables_dir)
    out, _ = domain_report_export(t.catalog(), out_path or new_run_folder(spark, "domain_report_export"))
    keys = ", ".join(f"`{k}` string" for k in REPORT_KEYS)
    totals = ", ".join(f"`{domain_column(d)}` double" for d in sorted(ALLOWED_DOMAINS))
    return read_report(spark, out, f"{keys}, {totals}")


def report_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts along the domain report."""
    return report_row_counts(TableFolder(spark, tables_dir).catalog())


# Reference SQL (DuckDB) ---------------------------------------------------------------

_TOK = (
    f"{_q.DOCS}, tok AS (SELECT _id, database, t AS token, split_part(t, '~', 1) AS domain, "
    "nullif(TRY_CAST(CASE WHEN contains(t, '~') THEN split_part(t, '~', 2) END AS DOUBLE), 'NaN'::DOUBLE) AS cnt "
    "FROM (SELECT _id, database, unnest(additional.search_domains) AS t FROM docs) WHERE t IS NOT NULL)"
)
_DT_F, _DT_L = _q.flatten_ctes("docs", ANNOTATION_ARRAYS)
DOMAIN_TOKENS_SQL = (
    f"WITH {_q.DOCS}, {_DT_F} SELECT _id, accession, database, flatTissue, flatDisease, flatSpecies, flatOmicsType, "
    "split_part(flatDomain, '~', 1), "
    "nullif(TRY_CAST(CASE WHEN contains(flatDomain, '~') THEN split_part(flatDomain, '~', 2) END AS DOUBLE), 'NaN'::DOUBLE) "
    f"FROM {_DT_L}"
)
DOMAIN_LINK_COUNTS_SQL = f"WITH {_TOK} SELECT _id, domain, sum(cnt), count(*) FROM tok GROUP BY _id, domain"
DOMAIN_TOTALS_BY_DATABASE_SQL = (
    f"WITH {_TOK} SELECT database, domain, sum(cnt), count(DISTINCT _id) FROM tok GROUP BY database, domain"
)
TOP_DOMAINS_PER_DATABASE_SQL = (
    f"WITH {_TOK}, t AS (SELECT database, domain, sum(cnt) AS total FROM tok GROUP BY database, domain "
    "HAVING sum(cnt) IS NOT NULL), r AS (SELECT database, CAST(row_number() OVER (PARTITION BY database "
    "ORDER BY total DESC, domain) AS INTEGER) AS rank, domain, total FROM t) SELECT * FROM r WHERE rank <= 5"
)
DOMAIN_TOKEN_ERRORS_SQL = (
    f"WITH {_TOK}, k AS (SELECT database, 'no_separator' AS kind FROM tok WHERE NOT contains(token, '~') "
    "UNION ALL SELECT database, 'bad_count' FROM tok WHERE contains(token, '~') AND cnt IS NULL "
    "UNION ALL SELECT database, 'extra_part' FROM tok WHERE len(string_split(token, '~')) > 2) "
    "SELECT database, kind, count(*) FROM k GROUP BY database, kind"
)
APPROX_DOMAIN_SHARE_SQL = (
    f"WITH {_TOK}, c AS (SELECT domain, count(*) AS n FROM tok GROUP BY domain) "
    "SELECT domain, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01"
)
_RF, _RL = _q.flatten_ctes("docs", REPORT_ARRAYS)
_ALLOWED_LIST = ", ".join(f"'{d}'" for d in ALLOWED_DOMAINS)
REPORT_ROW_COUNTS_SQL = (
    f"WITH {_q.DOCS}, {_RF}, r AS (SELECT *, split_part(flatDomain, '~', 1) IN ({_ALLOWED_LIST}) AS ok FROM {_RL}), "
    f"g AS (SELECT count(*) AS n, count(*) FILTER (WHERE ok) AS a FROM r GROUP BY {', '.join(REPORT_KEYS)}) "
    "SELECT sum(n), sum(a), count(*) FILTER (WHERE a > 0), count(*) FROM g"
)
