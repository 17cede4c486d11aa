"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised separately, so that a few
centroids per half span thousands of cells. A query walks through centroid
pairs by summed distance, nearest first, with a heap, until the cells hold
enough vectors; those are reranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concierge.llm.tables import written

#: Vectors that centroids and the share of vectors to visit are fitted on.
SAMPLE = 20_000
CENTROIDS = 64
TARGET_RECALL = 0.96
#: Vectors that one task compares with its queries at a time.
SHARD = 5_000
QUERY_BLOCK = 256


def _squared(p: np.ndarray, c: np.ndarray) -> np.ndarray:
    return np.maximum((p**2).sum(axis=1)[:, None] + (c**2).sum(axis=1) - 2 * p @ c.T, 0)


def _centroids(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]].copy()
    for _ in range(rounds):
        nearest = _squared(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray  # centroids of the first half
    second: np.ndarray
    share: float  # part of all vectors that a query visits

    @property
    def half(self) -> int:
        return self.first.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a = _squared(vectors[:, : self.half], self.first).argmin(axis=1)
        b = _squared(vectors[:, self.half :], self.second).argmin(axis=1)
        return a * len(self.second) + b

    def visited(self, query: np.ndarray, counts: np.ndarray, enough: float) -> list[int]:
        """Cells by summed centroid distance until they hold ``enough``."""
        a = _squared(query[None, : self.half], self.first)[0]
        b = _squared(query[None, self.half :], self.second)[0]
        by_a, by_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap, out, found = [(a[by_a[0]] + b[by_b[0]], 0, 0)], [], 0
        while heap and found < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i]) * len(b) + int(by_b[j])
            if counts[cell]:
                out.append(cell)
                found += counts[cell]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[by_a[i]] + b[by_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[by_a[i + 1]] + b[by_b[0]], i + 1, 0))
        return out


def fit_index(sample: np.ndarray, k: int, centroids: int = CENTROIDS, recall: float = TARGET_RECALL) -> MultiIndex:
    """Centroids of both halves, and the share of vectors to visit so that the
    sample's own nearest neighbours are found with ``recall``."""
    rng = np.random.default_rng(3)
    half = sample.shape[1] // 2
    parts = [_centroids(h, centroids, rng) for h in (sample[:, :half], sample[:, half:])]
    index = MultiIndex(*parts, 1.0)
    cells = index.cells(sample)
    counts = np.bincount(cells, minlength=len(parts[0]) * len(parts[1]))
    needed = []
    for q in rng.permutation(len(sample))[:300]:
        distance = _squared(sample[q : q + 1], sample)[0]
        distance[q] = np.inf
        nearest = np.argsort(distance, kind="stable")[: min(k, len(sample) - 1)]
        order = index.visited(sample[q], counts, np.inf)
        reached = dict(zip(order, np.cumsum(counts[order]), strict=True))
        needed.extend(reached[c] / len(sample) for c in cells[nearest])
    return MultiIndex(*parts, float(np.quantile(needed, recall)) if needed else 1.0)


def searchable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has values only, all finite and not all zero, and the
    table's usual number of them; as ``vec_id`` and ``embedding`` of doubles."""
    finite = "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    good = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        .filter(f"vec_id is not null and v is not null and {finite}")
    )
    usual = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("v") == (usual["n"] if usual else 0)).select("vec_id", F.col("v").alias("embedding"))


def _nearest(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the candidates by exact distance, ties by id.
    ``near``: squared distances to all, infinite for what is no candidate."""
    if len(near) > k:
        near = np.where(near <= np.partition(near, k - 1)[k - 1] + 1e-9 * (1 + query @ query), near, np.inf)
    at = np.flatnonzero(np.isfinite(near))
    score = np.sqrt(((vectors[at] - query) ** 2).sum(axis=1))
    at, score = (x[np.lexsort((ids[at], score))[:k]] for x in (at, score))
    return pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": score})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both
    with vec_id and embedding), the query's own id left out: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    See ``searchable`` for the rows that take part. A query gets fewer rows
    only where fewer candidates exist; equal distances rank by vec_id."""
    spark = vectors.sparkSession
    good = searchable(vectors)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if len(sample) < 2 or len(sample[0]["embedding"]) < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(np.array([r["embedding"] for r in sample]), k)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(cell=index.cells(np.stack(b["embedding"])))

    cells = written(good.mapInPandas(assign, "vec_id long, embedding array<double>, cell int"), "multi-index")
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in cells.groupBy("cell").count().collect():  # one row per centroid pair at most
        counts[row["cell"]] = row["count"]
    begins = np.cumsum(counts) - counts
    enough = max(index.share * counts.sum(), 20 * k)

    # Cells lie one after the other on a line that is cut into shards; a large
    # cell reaches over several.
    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            within = b["spread"].to_numpy() % counts[b["cell"]]
            yield b.assign(shard=(begins[b["cell"]] + within) // SHARD).drop(columns="spread")

    sharded = cells.withColumn("spread", F.xxhash64("vec_id")).mapInPandas(
        shard, "vec_id long, embedding array<double>, cell int, shard long"
    )

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for query_id, vector in zip(b["vec_id"], b["embedding"], strict=True):
                visited = np.array(index.visited(vector, counts, enough))
                marks = np.zeros(len(counts), bool)
                marks[visited] = True
                shards = {s for c in visited for s in range(begins[c] // SHARD, (begins[c] + counts[c] - 1) // SHARD + 1)}
                yield pd.DataFrame({
                    "query_id": query_id, "query": [vector] * len(shards), "visited": np.packbits(marks).tobytes(),
                    "shard": sorted(shards),
                })

    good_queries = searchable(queries).join(good.limit(1).select(F.size("embedding").alias("n")), F.size("embedding") == F.col("n"))
    planned = good_queries.select("vec_id", "embedding").mapInPandas(
        plan, "query_id long, query array<double>, visited binary, shard long"
    )

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(own) and len(asked):
            ids, vectors, cell = own["vec_id"].to_numpy(), np.stack(own["embedding"]), own["cell"].to_numpy()
            for at in range(0, len(asked), QUERY_BLOCK):
                block = asked.iloc[at : at + QUERY_BLOCK]
                points = np.stack(block["query"])
                for query, query_id, near, marks in zip(
                    points, block["query_id"], _squared(points, vectors), block["visited"], strict=True
                ):
                    allowed = np.unpackbits(np.frombuffer(marks, np.uint8))[cell].astype(bool) & (ids != query_id)
                    found.append(_nearest(query, query_id, ids, vectors, np.where(allowed, near, np.inf), k))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    partial = planned.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInPandas(
        lambda asked, own: search(own, asked), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
