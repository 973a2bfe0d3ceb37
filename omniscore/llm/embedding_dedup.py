"""Near-duplicate embeddings by an inverted index with product quantisation.

Unit vectors are filed in coarse lists by their nearest centre, and what remains of them is
stored as one code per subspace. A query looks into its nearest lists and estimates the
distance to each entry from tables of subspace distances. An entry's own coding error is kept
with it, so by the triangle inequality the estimate never rules out a vector that is near
enough. Survivors are compared exactly.

Centres and codes are learned on a bounded sample; every vector is filed and every vector is a
query. Equal vectors are one entry. Lists are cut into blocks, and a task compares one block
of queries with one block of entries, so a long list is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniscore.llm.tables import read_table, written
from omniscore.operators.components import connected_components

COSINE = 0.98
SAMPLE = 20_000  # vectors of each length that centres and codes are learned on, the same at every size
SUBSPACES = 8
CODES = 64
LIST_VECTORS = 1000  # aimed at; the number of lists grows with the table
MOST_LISTS = 4096
PROBES = 8
BLOCK = 500


def _means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters, or of fewer where there are fewer points."""
    rng = np.random.default_rng(0)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    distance = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres, and a codebook for each subspace of the residuals."""

    centres: np.ndarray
    books: list[np.ndarray]
    cuts: list[int]

    @staticmethod
    def learn(sample: np.ndarray, lists: int) -> Quantiser:
        centres = _means(sample, lists)
        rest = sample - centres[_nearest(sample, centres, 1)[:, 0]]
        cuts = [int(c) for c in np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1)]
        books = [_means(rest[:, a:b], CODES) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return Quantiser(centres, books, cuts)

    def parts(self, rest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b, book in zip(self.cuts[:-1], self.cuts[1:], self.books, strict=True):
            yield rest[:, a:b], book

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far the coded vectors are from the true ones."""
        codes = np.stack([_nearest(own, book, 1)[:, 0] for own, book in self.parts(rest)], axis=1)
        coded = np.concatenate([book[c] for (_, book), c in zip(self.parts(rest), codes.T, strict=True)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each query residual to each coded vector, from tables per subspace."""
        total = np.zeros((len(rest), len(codes)))
        for (own, book), c in zip(self.parts(rest), codes.T, strict=True):
            total += ((own[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)[:, c]
        return np.sqrt(total)


def _file(index: Quantiser) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A row for each list that a vector looks into; ``code`` is set in the list that holds it."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            unit = np.stack(batch["unit"].to_numpy())
            lists = _nearest(unit, index.centres, PROBES)
            codes, errors = index.encode(unit - index.centres[lists[:, 0]])
            for place, own in enumerate(lists.T):
                yield pd.DataFrame(
                    {
                        "label": batch["label"],
                        "list": own,
                        "vec_id": batch["vec_id"],
                        "unit": [u.tobytes() for u in unit.astype("<f4")],
                        "code": [c.tobytes() for c in codes] if place == 0 else None,
                        "error": errors,
                    }
                )

    return rows


def _compare(index: Quantiser, cosine: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    reach = np.sqrt(2 - 2 * cosine) + 1e-5

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, ids, units, entries, codes, errors in batch.itertuples(index=False, name=None):
                queries = np.frombuffer(b"".join(units), "<f4").reshape(len(ids), -1) - index.centres[number]
                coded = np.frombuffer(b"".join(codes), np.uint8).reshape(len(entries), -1)
                near = index.distances(queries, coded) <= reach + np.asarray(errors)[None, :]
                q, e = np.nonzero(near)
                one, other = np.asarray(ids)[q], np.asarray(entries)[e]
                apart = one != other
                yield pd.DataFrame({"a": np.minimum(one, other)[apart], "b": np.maximum(one, other)[apart]})

    return candidates


def _unit(vector: str) -> str:
    norm = f"sqrt(aggregate({vector}, 0D, (s, x) -> s + x * x))"
    return f"transform({vector}, x -> x / {norm})"


def near_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of ``cosine`` or more.

    Returns one row per row of ``vectors`` (``vec_id, embedding, label``): ``vec_id``;
    ``n_links``, the other vectors linked directly; ``component_id``, the smallest ``vec_id``
    reachable; ``kept``, true for that vector. Vectors that are null, empty, zero or hold null,
    NaN or infinite components, or have no label, are linked with nothing.
    """
    spark = vectors.sparkSession
    every = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v"))
    fit = F.expr(
        "label is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(v, x -> x <> 0)"
    )
    classes = written(
        every.where(fit).groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("unit", F.expr(_unit("v"))),
        "embedding-classes",
    )
    sizes = {r["dimensions"]: r["count"] for r in classes.groupBy(F.size("unit").alias("dimensions")).count().collect()}
    found = None
    for dimensions, n in sorted(sizes.items()):  # vectors of different lengths are never compared
        own = classes.where(F.size("unit") == dimensions)
        sample = own.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("unit").toPandas()["unit"]
        lists = int(np.clip(n // LIST_VECTORS, 1, MOST_LISTS))
        index = Quantiser.learn(np.stack(sample), lists)
        filed = own.select("label", "vec_id", "unit").mapInPandas(
            _file(index), f"label {dict(vectors.dtypes)['label']}, list int, vec_id long, unit binary, code binary, error double"
        )
        filed = written(filed, "embedding-lists")
        blocks = filed.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        dealt = filed.join(written(blocks, "embedding-blocks"), ["label", "list"])
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        by = ["label", "list", "block"]
        queries = dealt.groupBy(*by).agg(F.collect_list(F.struct("vec_id", "unit")).alias("q"))
        entries = dealt.where("code is not null").groupBy(*by).agg(
            F.collect_list(F.struct("vec_id", "code", "error")).alias("e")
        )
        pairs = queries.join(entries.drop("block"), ["label", "list"]).select(
            "list", "q.vec_id", "q.unit", F.col("e.vec_id").alias("entries"), "e.code", "e.error"
        )
        pairs = pairs.repartition("list", F.xxhash64("vec_id", "entries"))
        near = pairs.mapInPandas(_compare(index, cosine), "a long, b long")
        found = near if found is None else found.union(near)
    if found is None:
        found = spark.createDataFrame([], "a long, b long")
    one = classes.select(F.col("vec_id").alias("a"), F.col("v").alias("v_a"), F.col("copies").alias("copies_a"))
    other = classes.select(F.col("vec_id").alias("b"), F.col("v").alias("v_b"), F.col("copies").alias("copies_b"))
    exact = F.expr(
        "aggregate(zip_with(v_a, v_b, (x, y) -> x * y), 0D, (s, x) -> s + x)"
        " / sqrt(aggregate(v_a, 0D, (s, x) -> s + x * x)) / sqrt(aggregate(v_b, 0D, (s, x) -> s + x * x))"
    )
    links = found.distinct().join(one, "a").join(other, "b").where(exact >= cosine).select("a", "b", "copies_a", "copies_b")
    links = written(links, "embedding-links")
    ends = links.select(F.col("a").alias("item"), F.col("a").alias("key")).union(links.select("b", "a")).distinct()
    items = ends.select("item").distinct()
    components = connected_components(items, ends).withColumnRenamed("item", "class_id")
    degrees = links.select(F.col("a").alias("class_id"), F.col("copies_b").alias("n")).union(links.select("b", "copies_a"))
    degrees = degrees.groupBy("class_id").agg(F.sum("n").alias("linked"))
    groups = classes.select("label", "v", F.col("vec_id").alias("class_id"), "copies")
    groups = groups.join(components, "class_id", "left").join(degrees, "class_id", "left")
    groups = written(groups, "embedding-groups")
    component = F.coalesce("component", "class_id", "vec_id")
    return every.join(groups, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate ``embeddings`` of equal label, at a cosine of 0.98 or more."""
    return near_embeddings(read_table(spark, tables_dir, "embeddings"))
