"""Exact top-k search by inner product with M-trees.

Vectors are lifted by one component to equal length; then the largest inner
product is the smallest distance, and a metric tree applies.  Every page of a tree stores its covering
radius and its distance to the page above; by the triangle inequality both rule out pages and vectors before any
distance to them is computed.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import stored
from .texts import quoted

PAGE = 256


class MTree:
    """A metric tree over whole-number vectors; pages hold up to ``PAGE`` entries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.width = ids[order], vectors.shape[1]
        norms = (vectors[order].astype(float) ** 2).sum(axis=1)
        self.top = float(norms.max())
        self.exact = self.top < 2 ** 50  # then doubles hold every score without rounding
        self.vectors = vectors[order].astype(float) if self.exact else vectors[order]
        lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.top - norms, 0))]).astype(float)
        self.pages: list[tuple] = []
        # center, None, rows, distance of each to the center, vectors; or center, children, their centers, distances, radii
        self.radius = [0.0]
        self.root = self._build(lifted, np.arange(len(ids)))

    def _build(self, lifted: np.ndarray, rows: np.ndarray) -> int:
        center = lifted[rows].mean(axis=0)
        if len(rows) <= PAGE:
            away = np.linalg.norm(lifted[rows] - center, axis=1)
            self.pages.append((center, None, rows, away, self.vectors[rows]))
            return len(self.pages) - 1
        count = min(PAGE, -(-len(rows) // (PAGE // 2)))
        pivots = lifted[rows[np.linspace(0, len(rows) - 1, count).astype(int)]]
        near = ((pivots ** 2).sum(axis=1) - 2 * lifted[rows] @ pivots.T).argmin(axis=1)
        groups = [rows[near == k] for k in range(count)]
        groups = [g for g in groups if len(g)]
        if len(groups) == 1:  # equal vectors: any split is as good
            groups = np.array_split(rows, count)
        children = [self._build(lifted, g) for g in groups]
        centers = np.array([self.pages[c][0] for c in children])
        radii = np.array([np.linalg.norm(lifted[g] - c, axis=1).max() for g, c in zip(groups, centers)])
        self.pages.append((center, children, centers, np.linalg.norm(centers - center, axis=1), radii))
        return len(self.pages) - 1

    def search(self, query: np.ndarray, k: int, skip: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), larger scores and then smaller ids first, without the id ``skip``."""
        lifted = np.append(query, 0).astype(float)
        if self.exact and lifted @ lifted < 2 ** 50:
            query = lifted[:-1]
        length = float(lifted @ lifted) + self.top
        slack = 1e-9 * length + 0.5  # scores are whole numbers
        best: list[tuple[int, int]] = []
        bound = lambda distance: (length - np.maximum(distance, 0) ** 2) / 2 + slack
        start = float(np.linalg.norm(lifted - self.pages[self.root][0]))
        queue = [(-math.inf, self.root, start)]
        while queue:
            most, page, distance = heapq.heappop(queue)
            least = best[0][0] if len(best) == k else -math.inf
            if -most < least:
                break
            _, children, entries, away, radii = self.pages[page]  # on a leaf, radii are the vectors
            if children is None:
                near = bound(np.abs(distance - away)) >= least
                scores = (radii if near.all() else radii[near]) @ query
                good = scores >= least
                for score, row in zip(scores[good].tolist(), self.ids[entries[near][good]].tolist()):
                    if row != skip and (len(best) < k or (score, -row) > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (score, -row))
                continue
            open_ = np.flatnonzero(bound(np.abs(distance - away) - radii) >= least)
            exact = np.linalg.norm(entries[open_] - lifted, axis=1)
            for child, far, most in zip(open_.tolist(), exact.tolist(), bound(exact - radii[open_]).tolist()):
                if most >= least:
                    heapq.heappush(queue, (-most, children[child], far))
        return [(int(score), -row) for score, row in sorted(best, reverse=True)]


def whole_vectors(table: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """(id, vector) with components floor(scale * x); rows that are null or hold null or non-finite components go."""
    values = F.col(quoted(vector))
    good = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(values.isNotNull() & good & F.col(quoted(vec_id)).isNotNull()).select(
        F.col(quoted(vec_id)).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0."""
    out = np.zeros((len(column), width), np.int64)
    for row, value in zip(out, column):
        row[:len(value)] = value.values.to_numpy(zero_copy_only=False)
    return out


def build_index(vectors: DataFrame, tree_rows: int = 20_000) -> DataFrame:
    """One row per M-tree of up to ``tree_rows`` vectors, stored in the shared folder."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        def tree():
            table = pa.Table.from_batches(held).combine_chunks()
            width = max(1, max(len(v) for v in table.column("vector")))
            made = MTree(table.column("id").to_numpy(), _matrix(table.column("vector").chunk(0), width))
            return pa.RecordBatch.from_pydict({"tree": pa.array([pickle.dumps(made)], pa.binary())})
        for batch in batches:
            for at in range(0, batch.num_rows, tree_rows):
                part = batch.slice(at, tree_rows)
                if held and rows + part.num_rows > tree_rows:
                    yield tree()
                    held, rows = [], 0
                if part.num_rows:
                    held.append(part)
                    rows += part.num_rows
        if held:
            yield tree()

    return stored(vectors.mapInArrow(build, "tree binary"))


def top_k(index: DataFrame, queries: DataFrame, k: int = 10, block: int = 20_000) -> DataFrame:
    """The ``k`` best vectors for each query: query_id, rank (from 1), vec_id, score.

    A query never finds its own id; equal scores go to the smaller id.  Queries are
    broadcast in blocks of about ``block`` rows, so what a task holds does not grow with their number.
    """
    spark = index.sparkSession
    queries = stored(queries)
    count = max(1, math.ceil(queries.count() / block))
    found = None
    for part in range(count):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(count)) == part).collect()
        shared = spark.sparkContext.broadcast([(r["id"], np.array(r["vector"], np.int64)) for r in rows])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for blob in batch.column("tree"):
                    tree = pickle.loads(blob.as_py())
                    width, out = tree.width, []
                    for name, vector in shared.value:
                        query = np.zeros(width, np.int64)
                        query[:min(width, len(vector))] = vector[:width]
                        out += [(name, row, score) for score, row in tree.search(query, k, name)]
                    yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(3)],
                                                     ["query_id", "vec_id", "score"])

        here = index.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        found = here if found is None else found.union(here)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", 1024)
    return top_k(build_index(vectors), vectors.where(F.col("id") % 100 == 0))
