"""Approximate nearest neighbours by cosine, with a forest of random-projection trees.

Each tree halves the vectors level by level at the median of a random direction; directions and
medians come from a bounded sample, and every row is placed in one leaf of each tree. A query
searches all trees through one priority queue: the branch whose dividing planes lie nearest to the
query is opened next, whichever tree it belongs to, until enough leaves are found. All rows of
those leaves are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import share_of_rows, shuffle_tasks, stored

SAMPLE = 20_000
TREES = 8
ROWS_PER_LEAF = 128
#: Leaves that a query opens, as a share of those of all trees, and at least so many. Vectors without
#: any structure need this share for a recall over 0.9; clustered ones do with less.
OPENED_SHARE = 0.08
LEAST_OPENED = 96
#: Rows of one leaf that are compared within one task; those of larger leaves are dealt to several.
CROWD = 8192


@dataclass
class Forest:
    """``directions[tree, level]`` and the medians of each tree's nodes in heap order (root 1)."""

    directions: np.ndarray
    medians: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        leaves = np.ones((len(vectors), len(self.directions)), dtype=np.int64)
        for tree, (directions, medians) in enumerate(zip(self.directions, self.medians)):
            sides = vectors @ directions.T
            for level in range(self.depth):
                node = leaves[:, tree]
                leaves[:, tree] = 2 * node + (sides[:, level] > medians[node])
        return leaves

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs nearest to ``vector``, through one queue for all trees."""
        sides = (self.directions @ vector).tolist()
        queue = [(0.0, tree, 1, 0) for tree in range(len(sides))]
        found = []
        while queue and len(found) < leaves:
            far, tree, node, level = heapq.heappop(queue)
            while level < self.depth:
                gap = sides[tree][level] - self.medians[tree][node]
                level += 1
                heapq.heappush(queue, (far + gap * gap, tree, 2 * node + (gap <= 0), level))
                node = 2 * node + (gap > 0)
            found.append((tree, node))
        return found


def grow_forest(sample: np.ndarray, rows: int, trees: int = TREES, rows_per_leaf: int = ROWS_PER_LEAF,
                seed: int = 11) -> Forest:
    """Trees over ``sample`` with leaves for about ``rows_per_leaf`` of all ``rows`` each."""
    rng = np.random.default_rng(seed)
    depth = int(np.clip(np.ceil(np.log2(max(rows, 1) / rows_per_leaf)), 0, np.log2(max(len(sample), 8) / 8)))
    # Perpendicular directions let the squared distances to a leaf's planes add up.
    depth = min(depth, sample.shape[1])
    directions = np.stack([np.linalg.qr(rng.normal(size=(sample.shape[1], depth)))[0].T for _ in range(trees)])
    medians = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        node = np.ones(len(sample), dtype=np.int64)
        for level in range(depth):
            side = sample @ directions[tree, level]
            order = np.lexsort((side, node))
            inner, first, size = np.unique(node[order], return_index=True, return_counts=True)
            medians[tree, inner] = side[order][first + size // 2]
            node = 2 * node + (side > medians[tree, node])
    return Forest(directions, medians)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(rows, -1)


def nearest_in_leaf(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and cosine of the ``k`` best rows per query; ties go to earlier rows.

    Products are summed row by row, so equal vectors get exactly equal scores.
    """
    sizes = np.sqrt((vectors * vectors).sum(axis=1))
    found = []
    step = max(1, (1 << 21) // max(1, vectors.size))
    for lo in range(0, len(queries), step):
        some = queries[lo:lo + step]
        scores = (some[:, None, :] * vectors[None, :, :]).sum(axis=2)
        scores /= np.sqrt((some * some).sum(axis=1))[:, None] * sizes
        least = np.partition(scores, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(some), -np.inf)
        ties = scores == least[:, None]
        better = scores > least[:, None]
        ties &= np.cumsum(ties, axis=1) <= (k - better.sum(axis=1))[:, None]
        query, row = np.nonzero(better | ties)
        found.append((query + lo, row, scores[query, row]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best different rows of each query; ties go to the smaller id."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (row[1:] != row[:-1])
    query, row, score = query[new], row[new], score[new]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], score[place < k]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", sample: int = SAMPLE, opened: float = OPENED_SHARE) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds, by largest cosine.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score`` (the exact cosine in double
    precision); ties go to the smaller id. Vectors that are null, all zero or hold null or
    non-finite components, and rows without an id, take no part; all others must have one length.
    Planes are fitted on about ``sample`` rows; every row is indexed. With few rows all are compared.
    """
    spark = vectors.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
                                & ~F.exists(vector_col, bad) & F.exists(vector_col, lambda x: x != 0))
                  .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")))
    count = rows.count()
    some = rows.where(share_of_rows(F.col("id"), min(1.0, sample / max(count, 1)))).orderBy("id").select("vector").toArrow()
    empty = "query_id long, rank int, " + id_col + " long, score double"
    if not some.num_rows:
        return spark.createDataFrame([], empty)
    points = _matrix(some.column(0), some.num_rows)
    forest = grow_forest(points / np.linalg.norm(points, axis=1, keepdims=True), count)
    shared = spark.sparkContext.broadcast(forest)
    leaves = max(LEAST_OPENED, round(opened * forest.medians.size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), batch.num_rows)
            placed = shared.value.place(own / np.linalg.norm(own, axis=1, keepdims=True))
            for tree in range(placed.shape[1]):
                yield pa.RecordBatch.from_arrays([pa.array(placed[:, tree] << 16 | tree), batch.column(0), batch.column(1)],
                                                 names=["leaf", "id", "vector"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), batch.num_rows)
            found = [(k, node << 16 | tree) for k, v in enumerate(own / np.linalg.norm(own, axis=1, keepdims=True))
                     for tree, node in shared.value.search(v, leaves)]
            at = pa.array([k for k, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([leaf for _, leaf in found], pa.int64()), batch.column(0).take(at),
                                              batch.column(1).take(at)], names=["leaf", "id", "vector"])

    schema = "leaf long, id long, vector array<double>"
    placed = rows.select("id", "vector").mapInArrow(index, schema)
    # One row per leaf; the number of leaves is bounded by the sample, so this table is small.
    crowded = (placed.groupBy("leaf").count().where(F.col("count") > CROWD)
               .select("leaf", F.ceil(F.col("count") / CROWD).alias("cuts")))
    crowded = stored(crowded)
    cuts = F.coalesce("cuts", F.lit(1).cast("long"))
    hosts = (placed.join(F.broadcast(crowded), "leaf", "left")
             .select("leaf", F.pmod(F.xxhash64("id"), cuts).alias("part"), "id", "vector", F.lit(False).alias("asks")))
    guests = (rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(probe, schema)
              .join(F.broadcast(crowded), "leaf", "left")
              .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), cuts - 1)).alias("part"), "id", "vector",
                      F.lit(True).alias("asks")))
    tasks = max(4 * shuffle_tasks(spark), -(-count * TREES // 50_000))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("leaf", "ascending"), ("part", "ascending"), ("asks", "ascending"), ("id", "ascending")])
        ids, asks, own = (table.column("id").to_numpy(), table.column("asks").to_numpy(),
                          _matrix(table.column("vector"), table.num_rows))
        place = np.stack([table.column("leaf").to_numpy(), table.column("part").to_numpy()])
        edges = np.concatenate([[0], np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1, [len(ids)]])
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for lo, hi in zip(edges, edges[1:]):
            middle = lo + int(np.searchsorted(asks[lo:hi], True))
            if lo < middle < hi:
                # One more than k, as a query meets itself.
                query, row, score = nearest_in_leaf(own[middle:hi], own[lo:middle], k + 1)
                other = ids[middle + query] != ids[lo + row]
                for out, x in zip(found, (ids[middle + query], ids[lo + row], score)):
                    out.append(x[other])
        return pa.table(list(_best(*map(np.concatenate, found), k)), names=["query_id", "id", "score"])

    found = (hosts.unionByName(guests).withColumn("task", F.pmod(F.xxhash64("leaf", "part"), F.lit(tasks)))
             .groupBy("task").applyInArrow(compare, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
