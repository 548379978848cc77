"""Nearest neighbours by inner product with stable projections and a kd-tree.

Vectors are lengthened by one component so that the largest inner product is
the shortest distance, and projected to a few dimensions by a random normal
matrix.  For a pair at distance r the squared projected distance is r squared
times a chi-square variable.  A kd-tree over the projections yields a query's
surroundings from the nearest on; they are verified with the original vectors
until a chi-square test says that a nearer neighbour would hardly lie so far
out.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, exp, factorial, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import read_table
from wardline.operators.materialize import materialize

PROJECTED = 8
#: Vectors that the tree's splits are fitted on at most (on average); all vectors are indexed.
TREE_VECTORS = 20_000
CELL_VECTORS, LEAF_VECTORS, QUERY_BLOCK = 16_384, 512, 32_768
#: Chance that a true neighbour lies within the projected distance where a search stops.
CONFIDENCE = 0.97
FOUND = "query_id long, vec_id array<long>, score array<double>"


@dataclass(frozen=True)
class StableTree:
    """Projection matrix, largest norm, and the kd-tree's splits: axis and value by heap order."""

    matrix: np.ndarray
    norm: float
    axis: np.ndarray
    value: np.ndarray

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Projections of lengthened vectors; a query's added component is 0."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - np.square(vectors).sum(axis=1), 0))
        return vectors @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def cell(self, points: np.ndarray) -> np.ndarray:
        """Number of the cell that each projection lies in."""
        node = np.zeros(len(points), np.int64)
        for _ in range(int(log2(len(self.axis) + 1))):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def boxes(self) -> np.ndarray:
        """Lower and upper corner of every cell."""
        box = np.empty((2 * len(self.axis) + 1, 2, self.matrix.shape[1]))
        box[0] = [[-np.inf], [np.inf]]
        for node in range(len(self.axis)):
            box[2 * node + 1], box[2 * node + 2] = box[node], box[node]
            box[2 * node + 1, 1, self.axis[node]] = box[2 * node + 2, 0, self.axis[node]] = self.value[node]
        return box[len(self.axis) :]


def chi_square_bound(chance: float, freedom: int = PROJECTED) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < chance else (low, x)
    return high


def _splits(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Splits at the median of the widest axis, level by level."""
    axis, value, groups = [], [], [points]
    for _ in range(depth):
        halves = []
        for group in groups:
            a = int(np.argmax(group.std(axis=0))) if len(group) else 0
            v = float(np.median(group[:, a])) if len(group) else 0.0
            axis.append(a)
            value.append(v)
            halves += [group[group[:, a] <= v], group[group[:, a] > v]]
        groups = halves
    return np.array(axis, np.int64), np.array(value)


def box_distance(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box; 0 inside."""
    gap = np.maximum(boxes[None, :, 0] - points[:, None], points[:, None] - boxes[None, :, 1])
    return np.square(np.maximum(gap, 0)).sum(axis=2)


def search_cell(tree: StableTree, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` vectors of a cell for each query, with -inf where there are fewer.

    ``floor`` is the inner product of the k-th neighbour known so far.  Leaves
    are visited from the nearest on, all queries that want the same one together.
    """
    best, score = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
    points, near = tree.project(vectors), tree.project(queries, query=True)
    inner = StableTree(tree.matrix, tree.norm, *_splits(points, ceil(log2(max(1.0, len(ids) / LEAF_VECTORS)))))
    leaf = inner.cell(points)
    members = [m for m in (np.flatnonzero(leaf == i) for i in range(len(inner.axis) + 1)) if len(m)]
    distance = box_distance(near, np.stack([[points[m].min(axis=0), points[m].max(axis=0)] for m in members]))
    order, bound = np.argsort(distance, axis=1), chi_square_bound(CONFIDENCE)
    reach = np.square(queries).sum(axis=1) + tree.norm**2
    active = np.arange(len(queries))
    for rank in range(len(members)):
        wanted = order[active, rank]
        known = np.maximum(score[active, -1], floor[active])
        go = distance[active, wanted] <= bound * np.maximum(reach[active] - 2 * known, 0) + 1e-9
        active, wanted = active[go], wanted[go]
        for i in np.unique(wanted):
            who, m = active[wanted == i], members[i]
            value = np.einsum("qd,nd->qn", queries[who], vectors[m], optimize=True)
            value[query_ids[who][:, None] == ids[m][None, :]] = -np.inf
            value, names = np.hstack([score[who], value]), np.hstack([best[who], np.broadcast_to(ids[m], value.shape)])
            top = np.lexsort((names, -value), axis=1)[:, :k]
            score[who], best[who] = np.take_along_axis(value, top, axis=1), np.take_along_axis(names, top, axis=1)
    return best, score


def fit_tree(vectors: DataFrame, seed: int = 5) -> StableTree:
    """Draws the projection and fits the splits for ``vec_id, vector`` rows of one length."""
    n, norm, size = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.max(F.size("vector"))).first()
    matrix = np.random.default_rng(seed).standard_normal(((size or 0) + 1, PROJECTED))
    tree = StableTree(matrix, float(norm or 0) ** 0.5, np.zeros(0, np.int64), np.zeros(0))
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < min(1.0, TREE_VECTORS / max(n, 1)) * (1 << 20)).select("vector").toArrow()[0]
    sample = np.array(drawn.to_pylist(), float).reshape(len(drawn), size or 0)
    return StableTree(matrix, tree.norm, *_splits(tree.project(sample), min(10, max(0, ceil(log2(max(n, 1) / CELL_VECTORS))))))


def usable_vectors(table: DataFrame, id_col: str, vector: str) -> DataFrame:
    """``vec_id, vector`` (doubles) without vectors that are null, zero, or hold null or non-finite components.

    Where vectors differ in length, the shorter ones are filled up with zeros.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter("vec_id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite & F.exists("vector", lambda x: x != 0))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def nearest_neighbours(table: DataFrame, queries, k: int = 20, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products found for each row that the condition ``queries`` on ``vec_id`` selects.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller id, and a query is not its own neighbour.  Rows without an id or a
    usable vector take no part.
    """
    vectors = materialize(usable_vectors(table, id_col, vector), "vectors")
    tree = fit_tree(vectors)
    boxes, bound = tree.boxes(), chi_square_bound(CONFIDENCE)

    def numbers(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def cells(batches):
        for batch in batches:
            if batch.num_rows:
                found = tree.cell(tree.project(numbers(pa.chunked_array([batch["vector"]]))))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(found)], ["vec_id", "vector", "cell"])

    placed = materialize(vectors.mapInArrow(cells, "vec_id long, vector array<double>, cell long"), "cells")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_VECTORS)).cast("int").alias("parts"))
    asked = placed.filter(queries)
    key = ["cell", "part", "block"]

    def search(points: pa.Table, wanted: pa.Table) -> pa.Table:
        if not points.num_rows or not wanted.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))], ["query_id", "vec_id", "score"])
        who = wanted["query_id"].to_numpy()
        best, score = search_cell(tree, points["vec_id"].to_numpy(), numbers(points["vector"]), who, numbers(wanted["vector"]), wanted["floor"].to_numpy(), k)
        return pa.table([pa.array(who), pa.array(list(best), pa.list_(pa.int64())), pa.array(list(score), pa.list_(pa.float64()))], ["query_id", "vec_id", "score"])

    def visit(wanted: DataFrame) -> DataFrame:
        # a cell's vectors are copied for each block of the queries that come to this cell, and not at all if none does
        work = parts.join(wanted.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks")), "cell")
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        held = placed.join(work, "cell").select("cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), every, "vec_id", "vector")
        dealt = wanted.join(work, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        block = F.pmod(F.xxhash64("query_id"), F.col("blocks")).cast("int").alias("block")
        # new columns, as both sides of the cogroup come from one table
        dealt = dealt.select(F.col("cell").alias("cell"), "part", block, "query_id", F.col("vector").alias("vector"), "floor")
        return held.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(search, FOUND)

    def others(batches):
        """The cells that a query has yet to visit, given what its own cell has yielded."""
        for batch in batches:
            if batch.num_rows:
                x, floor = numbers(pa.chunked_array([batch["vector"]])), batch["floor"].to_numpy()
                reach = np.square(x).sum(axis=1) + tree.norm**2 - 2 * np.maximum(floor, -1e300)
                go = box_distance(tree.project(x, query=True), boxes) <= bound * np.maximum(reach, 0)[:, None] + 1e-9
                go[np.arange(len(x)), batch["cell"].to_numpy()] = False
                row, cell = np.nonzero(go)
                yield pa.RecordBatch.from_arrays([batch["query_id"].take(pa.array(row)), batch["vector"].take(pa.array(row)), pa.array(floor[row]), pa.array(cell)], ["query_id", "vector", "floor", "cell"])

    # a query starts in the cell that its vector is stored in
    start = asked.select(F.col("vec_id").alias("query_id"), "vector", "cell")
    home = materialize(visit(start.withColumn("floor", F.lit(float("-inf")))), "home")
    floors = home.groupBy("query_id").agg(F.max(F.element_at("score", -1)).alias("floor"))
    rest = start.join(floors, "query_id").mapInArrow(others, "query_id long, vector array<double>, floor double, cell long")
    found = home.unionByName(visit(rest)).select("query_id", F.explode(F.arrays_zip("vec_id", "score")).alias("f")).select("query_id", "f.vec_id", "f.score").filter(F.col("score") > float("-inf"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
