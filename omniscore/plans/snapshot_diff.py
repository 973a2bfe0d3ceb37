"""What changed between two catalog snapshots, as updates for the document store.

Every document is first reduced to a digest of its fields, so only ids and digests are
shuffled to find the documents that differ. Fields are then compared by value for those alone.

An update is one row: ``_id``; ``change`` (``added``, ``removed`` or ``changed``); ``fields``, the
sorted names of the fields that differ, those inside structs as ``additional.tissue``; and
``document``, which holds all fields of an added document, only the new values of a changed one,
and is null for a removed one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omniscore.operators.dedup import whole_documents
from omniscore.operators.lookup import broadcast_if_small
from omniscore.sinks import write_table
from omniscore.sinks.snapshot import written_once
from omniscore.sources import read_catalog

# Up to this many ids to look up, hashes of them are broadcast, some tens of MB; more are joined by shuffle.
HASHED_IDS = 1_000_000


def _leaves(field: T.StructField) -> list[str]:
    """The names by which the parts of a column are compared and updated."""
    inner = field.dataType
    return [f"{field.name}.{f.name}" for f in inner.fields] if isinstance(inner, T.StructType) else [field.name]


def _compared(docs: DataFrame) -> list[str]:
    return sorted(leaf for f in docs.schema.fields if f.name != "_id" for leaf in _leaves(f))


def _digests(docs: DataFrame, name: str) -> DataFrame:
    """``_id`` and a digest of all fields; a null struct is like one whose fields are all null."""
    fields = F.struct(*[F.col(leaf).alias(leaf) for leaf in _compared(docs)])
    digest = F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)
    return docs.select("_id", digest.alias(name)).dropDuplicates(["_id"])


def _rebuilt(docs: DataFrame, value: Callable[[str], Column]) -> list[Column]:
    """The columns of ``docs`` but ``_id``, each part taken from ``value(name)``."""
    out = []
    for field in docs.schema.fields:
        if field.name == "_id":
            continue
        if isinstance(field.dataType, T.StructType):
            parts = [value(leaf).alias(leaf.split(".", 1)[1]) for leaf in _leaves(field)]
            some = F.coalesce(*[F.when(value(leaf).isNotNull(), True) for leaf in _leaves(field)])
            out.append(F.when(some, F.struct(*parts)).alias(field.name))
        else:
            out.append(value(field.name).alias(field.name))
    return out


def snapshot_updates(old: DataFrame, new: DataFrame) -> DataFrame:
    """The updates that turn the documents of ``old`` into those of ``new``, one per differing ``_id``.

    Both have the same columns. Rows sharing an ``_id`` are copies of one document. Null equals null
    and NaN equals NaN; a null array differs from an empty one, and the order of elements counts.
    """
    both = _digests(old, "old").join(_digests(new, "new"), "_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = both.where(~F.col("old").eqNullSafe(F.col("new"))).select("_id", change.alias("change"))
    differing = written_once(differing, "differing-documents")

    # The new snapshot lacks removed documents and the old one added ones, so one look-up serves both.
    ids = differing.where("change <> 'removed'").select("_id")
    hashes = ids.select(F.xxhash64("_id").alias("__hash"))
    held = broadcast_if_small(hashes, HASHED_IDS)

    def wanted(docs: DataFrame) -> DataFrame:
        if held is hashes:  # Too many to broadcast: a join by _id leaves documents where the next steps need them.
            found = docs.join(ids, "_id", "left_semi")
        else:  # An unchanged document with the hash of another is found too, and dropped below for lack of differing fields.
            found = docs.where("_id IS NOT NULL").join(held, F.xxhash64("_id") == F.col("__hash"), "left_semi")
        return found.dropDuplicates(["_id"])

    pairs = wanted(new).alias("new").join(wanted(old).alias("old"), F.col("new._id") == F.col("old._id"), "left")
    added = F.col("old._id").isNull()
    differ = {leaf: ~F.col(f"old.{leaf}").eqNullSafe(F.col(f"new.{leaf}")) for leaf in _compared(new)}
    fields = F.array_compact(F.array(*[F.when(~added & d, F.lit(leaf)) for leaf, d in differ.items()]))
    whole = F.struct(*[F.col(f"new.{c}") for c in new.columns if c != "_id"])
    edits = F.struct(*_rebuilt(new, lambda leaf: F.when(differ[leaf], F.col(f"new.{leaf}"))))
    present = pairs.select(
        "new._id",
        F.when(added, "added").otherwise("changed").alias("change"),
        fields.alias("fields"),
        F.when(added, whole).otherwise(edits).alias("document"),
    ).where("change = 'added' OR size(fields) > 0")
    none = F.array().cast("array<string>").alias("fields")
    gone = differing.where("change = 'removed'").select("_id", "change", none, F.lit(None).alias("document"))
    return present.union(gone)


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The documents of ``catalog`` after ``updates``; a struct left with nulls only becomes null."""
    known = updates.where("change <> 'added'").select(
        F.col("_id").alias("__id"), F.struct("change", "fields", "document").alias("__update")
    )
    docs = whole_documents(catalog).join(broadcast_if_small(known), F.col("_id") == F.col("__id"), "left")

    def value(leaf: str) -> Column:
        return F.when(F.array_contains("__update.fields", leaf), F.col(f"__update.document.{leaf}")).otherwise(F.col(leaf))

    same = docs.where("__update IS NULL").select(*catalog.columns)
    changed = docs.where("__update.change = 'changed'").select("_id", *_rebuilt(catalog, value)).select(*catalog.columns)
    added = updates.where("change = 'added'").select("_id", "document.*").select(*catalog.columns)
    return same.union(changed).union(added)


def write_snapshot_updates(spark: SparkSession, old_path: str, new_path: str, out_path: str, fmt: str = "parquet") -> str:
    """Write the updates from one catalog snapshot to a later one to ``out_path``."""
    old, new = (read_catalog(spark, path, fmt, keep_unknown_fields=True) for path in (old_path, new_path))
    return write_table(snapshot_updates(old, new), out_path, inputs=[old_path, new_path], job="snapshot-updates")
