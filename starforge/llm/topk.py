"""Exact top-k search by distributed histogram selection.

Every query is scored against every row, block by block. Instead of sorting scores, passes over the
blocks narrow down each query's k-th highest score: a histogram of all scores, merged over the
blocks, shows which bin holds it, and the next pass divides that bin. When bins have width one, a
last pass keeps the rows at or above the k-th score and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import stored

BIN_BITS = 8
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024


def _blocks(rows: DataFrame, count: int, per_block: int, extra: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Rows (``id``, ``vector`` and ``extra`` longs) packed as matrices, one row per block."""
    number = max(1, -(-count // per_block))
    names = ["ids", "matrix", *extra]

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = table.column("vector").combine_chunks()
        vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
        found = [table.column("id").to_numpy().tobytes(), vectors.flatten().to_numpy().astype("<f8").tobytes(),
                 *[table.column(c).to_numpy().tobytes() for c in extra]]
        return pa.table([pa.array([key[0].as_py()], pa.int64())] + [pa.array([x], pa.binary()) for x in found],
                        names=["block", *names])

    packed = (rows.select(F.pmod(F.xxhash64("id"), F.lit(number)).alias("block"), "id", "vector", *extra)
              .groupBy("block").applyInArrow(pack, "block long, " + ", ".join(f"{c} binary" for c in names)))
    return packed, number


def _pairs(queries: DataFrame, query_blocks: int, rows: DataFrame, row_blocks: int) -> DataFrame:
    """Each block of queries beside each block of rows, dealt over all tasks."""
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.select(F.col("block").alias("q"), spread(row_blocks).alias("r"),
                          *[F.col(c).alias(f"q_{c}") for c in queries.columns if c != "block"])
    right = rows.select(F.col("block").alias("r"), spread(query_blocks).alias("q"), "ids", "matrix")
    return left.join(right.hint("shuffle_merge"), ["q", "r"])


class _Scores:
    """Scores of one pair of blocks as non-negative numbers; -1 where a row is the query itself."""

    def __init__(self, row: dict, low: int):
        self.queries, self.ids = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "ids"))
        left, right = (np.frombuffer(row[c], "<f8").reshape(len(i), -1)
                       for c, i in (("q_matrix", self.queries), ("matrix", self.ids)))
        self.values = (left @ right.T).astype(np.int64) - low
        self.values[self.queries[:, None] == self.ids[None, :]] = -1


def top_scores(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
               vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    ``vector_col`` holds arrays of whole numbers, all of one length; rows with a null id, a null
    vector or a null component take no part. Returns ``query_id``, ``rank`` from 1, ``id_col`` and
    ``score``; ties go to the smaller id, and a query gets all other rows if there are fewer than
    ``k``. Inner products must stay below 2^53 to be exact; larger ones raise an error.
    """
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
                                & ~F.exists(vector_col, lambda x: x.isNull()))
                  .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, asked, bound = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(norm), F.lit(0.0))).first()
    if bound >= 2 ** 53:
        raise ValueError("components are too large for exact inner products")
    low, bits = -int(bound) - 1, (2 * int(bound) + 2).bit_length()
    packed, row_blocks = _blocks(rows, count, ROWS_PER_BLOCK)
    packed = stored(packed)
    queries = (rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
               .withColumns({"bin": F.lit(0).cast("long"), "above": F.lit(0).cast("long")}))
    shift = -(-bits // BIN_BITS) * BIN_BITS
    while shift:
        shift -= BIN_BITS

        def count_bins(batches: Iterator[pa.RecordBatch], shift: int = shift) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    scores = _Scores(row, low)
                    parent, above = (np.frombuffer(row[c], np.int64) for c in ("q_bin", "q_above"))
                    query, at = np.nonzero(scores.values >> (shift + BIN_BITS) == parent[:, None])
                    part = scores.values[query, at] >> shift & (1 << BIN_BITS) - 1
                    bins = np.bincount(query << BIN_BITS | part, minlength=len(parent) << BIN_BITS).reshape(len(parent), -1)
                    higher = np.cumsum(bins[:, ::-1], axis=1)[:, ::-1] - bins
                    # Below a block's own k-th score, its scores can't hold the k-th of all.
                    query, part = np.nonzero((bins > 0) & (higher + above[:, None] < k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(scores.queries[query]), pa.array(parent[query] << BIN_BITS | part),
                         pa.array(bins[query, part])], names=["id", "bin", "n"])

        asked_blocks, query_blocks = _blocks(queries, asked, QUERIES_PER_BLOCK, ("bin", "above"))
        merged = (_pairs(asked_blocks, query_blocks, packed, row_blocks)
                  .mapInArrow(count_bins, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        # The bin in which the count from above reaches k, or the lowest one if there are fewer rows.
        found = (merged.join(queries.select("id", "above"), "id")
                 .withColumn("higher", F.col("above") + F.sum("n").over(down) - F.col("n")).where(F.col("higher") < k)
                 .groupBy("id").agg(F.min_by(F.struct("bin", "higher"), "bin").alias("at")))
        queries = stored(queries.select("id", "vector").join(found, "id")
                         .select("id", "vector", F.col("at.bin").alias("bin"), F.col("at.higher").alias("above")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                scores = _Scores(row, low)
                least, above = (np.frombuffer(row[c], np.int64) for c in ("q_bin", "q_above"))
                ties = scores.values == least[:, None]
                # Rows are in id order, so the first ties are those with the smallest ids.
                ties &= np.cumsum(ties, axis=1) <= (k - above)[:, None]
                query, at = np.nonzero((scores.values > least[:, None]) | ties)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(scores.queries[query]), pa.array(scores.ids[at]), pa.array(scores.values[query, at] + low)],
                    names=["query_id", "id", "score"])

    asked_blocks, query_blocks = _blocks(queries, asked, QUERIES_PER_BLOCK, ("bin", "above"))
    found = _pairs(asked_blocks, query_blocks, packed, row_blocks).mapInArrow(keep, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
