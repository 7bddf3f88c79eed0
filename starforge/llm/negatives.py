"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

For each of its positives an anchor wants the best rows of other labels in a window of scores that
ends a little below the positive's own. The windows of one anchor overlap, so they are not searched
one by one. The windows' upper limits cut the scores into disjoint slots. Every pair of a block of
anchors and a block of rows keeps the best few rows of each slot, and so does their merger. An
anchor's slots, laid end to end from the highest down, then answer all windows: each one is the
part of that list from its own slot on, as far as its lower limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import shuffle_tasks, stored

ROWS_PER_BLOCK = 32_768
ANCHORS_PER_BLOCK = 16_384
#: Anchors of a block that are scored at once, which bounds a task's memory.
TILE = 256
LARGEST_SCORE = 1 << 44
#: Stands for the score of a positive that an anchor lacks.
NO_SCORE = -2 * LARGEST_SCORE


def _blocks(rows: DataFrame, number: int, kind: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows packed as arrays in id order, one row per block; rows with an id seen before are left out."""
    names = ["ids", "labels", "vectors", *extra]

    def flat(table: pa.Table, name: str) -> np.ndarray:
        column = table.column(name).combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy()

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("mark", "ascending")])
        ids = table.column("id").to_numpy()
        table = table.take(pa.array(np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))))
        found = [table.column("id").to_numpy(), table.column("label").to_numpy(), flat(table, "vector").astype(kind),
                 *[flat(table, c) for c in extra]]
        return pa.table([pa.array([key[0].as_py()], pa.int64())] + [pa.array([x.tobytes()], pa.binary()) for x in found],
                        names=["block", *names])

    return (rows.select(F.pmod(F.xxhash64("id"), F.lit(number)).alias("block"), "id", "label", "vector",
                        F.xxhash64("label", "vector").alias("mark"), *extra)
            .groupBy("block").applyInArrow(pack, "block long, " + ", ".join(f"{c} binary" for c in names)))


def _best(scores: np.ndarray, usable: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` highest usable scores of each line; of equal ones, the first."""
    width = scores.shape[1]
    # The place is the lower part of the key, so that no two keys of a line are equal.
    keys = np.where(usable, (scores + LARGEST_SCORE) * width + np.arange(width - 1, -1, -1), -1)
    at = np.argpartition(keys, max(0, width - k), axis=1)[:, -k:]
    line, place = np.nonzero(np.take_along_axis(keys, at, 1) >= 0)
    return line, at[line, place]


def _scored(anchors: DataFrame, anchor_blocks: int, rows: DataFrame, row_blocks: int, kind: str,
            choose: Callable[..., Iterator[tuple]]) -> DataFrame:
    """What ``choose`` keeps of the scores of each block of anchors with each block of rows."""
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = anchors.select(F.col("block").alias("a"), spread(row_blocks).alias("r"),
                          *[F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "block"])
    right = rows.select(F.col("block").alias("r"), spread(anchor_blocks).alias("a"), "ids", "labels", "vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, own, own_labels = (np.frombuffer(row[c], np.int64)
                                                for c in ("ids", "labels", "a_ids", "a_labels"))
                vectors = np.frombuffer(row["vectors"], kind).reshape(len(ids), -1).astype(float).T
                asked = np.frombuffer(row["a_vectors"], kind).reshape(len(own), -1)
                tops = np.frombuffer(row.get("a_tops") or b"", np.int64).reshape(len(own), -1)
                for lo in range(0, len(own), TILE):
                    part = slice(lo, lo + TILE)
                    scores = (asked[part].astype(float) @ vectors).astype(np.int64)
                    same = own_labels[part, None] == labels
                    for slot, line, at in choose(scores, same, own[part, None] != ids, tops[part]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[part][line]), pa.array(np.full(len(line), slot)), pa.array(ids[at]),
                             pa.array(scores[line, at])], names=["anchor", "slot", "id", "score"])

    return left.join(right.hint("shuffle_merge"), ["a", "r"]).mapInArrow(run, "anchor long, slot long, id long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "vector") -> DataFrame:
    """The best rows of other labels that score from ``low`` to ``high`` percent of each positive.

    A row's score is its inner product with the anchor, a row where ``is_anchor`` holds. An
    anchor's positives are the ``positives`` best other rows of its label, and each gets up to
    ``negatives`` rows. Higher scores come first, and of equal ones the smaller id. ``vector_col``
    holds arrays of whole numbers, all of one length.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label, vector or component take no part, and of rows
    with one id only one does. A positive whose score is below zero has no window. Empty tables
    give no rows. Vectors of different lengths, or too long for exact scores, raise an error.
    """
    usable = (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
                         & ~F.exists(vector_col, lambda x: x.isNull()))
              .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                      F.col(vector_col).cast("array<long>").alias("vector"),
                      F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, asked, bound, shortest, longest, largest = usable.agg(
        F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(norm), F.lit(0.0)), F.min(F.size("vector")),
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if bound >= LARGEST_SCORE:
        raise ValueError("components are too large for exact inner products")
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} components")
    kind = "<i2" if (largest or 0) < 1 << 15 else "<i8"
    row_blocks = max(shuffle_tasks(rows.sparkSession), -(-count // ROWS_PER_BLOCK))
    anchor_blocks = max(1, -(-asked // ANCHORS_PER_BLOCK))
    packed = stored(_blocks(usable, row_blocks, kind))
    anchors = usable.where("is_anchor")

    def best_of_label(scores, same, other, _):
        yield 0, *_best(scores, same & other, positives)

    def best_of_slots(scores, same, _, tops):
        # How many positives' upper limits lie at or above each score: these positives may take it.
        slots = sum((100 * scores <= high * top[:, None]).astype(np.int8) for top in tops.T)
        for slot in range(1, tops.shape[1] + 1):
            # The last of these positives has the lowest lower limit.
            fits = (slots == slot) & ~same & (100 * scores >= low * tops[:, slot - 1:slot])
            yield slot, *_best(scores, fits, negatives)

    order = [F.desc("score"), F.asc("id")]
    found = (_scored(_blocks(anchors, anchor_blocks, kind), anchor_blocks, packed, row_blocks, kind, best_of_label)
             .withColumn("rank", F.row_number().over(Window.partitionBy("anchor").orderBy(*order)))
             .where(F.col("rank") <= positives)
             .groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")))
    found = stored(found)
    tops = F.transform(F.sequence(F.lit(1), F.lit(positives)),
                       lambda i: F.coalesce(F.try_element_at("positives.score", i), F.lit(NO_SCORE)))
    limited = anchors.join(found.select(F.col("anchor").alias("id"), tops.alias("tops")), "id")
    slots = (_scored(_blocks(limited, anchor_blocks, kind, ("tops",)), anchor_blocks, packed, row_blocks, kind, best_of_slots)
             .withColumn("place", F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(*order)))
             .where(F.col("place") <= negatives)
             .groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
                 (-F.col("score")).alias("below"), "id", "slot", "score"))).alias("slots")))
    each = found.join(slots, "anchor").select("anchor", F.explode("positives").alias("positive"), "slots")
    window = F.slice(F.filter("slots", lambda x: (x["slot"] >= F.col("positive.rank"))
                              & (100 * x["score"] >= low * F.col("positive.score"))), 1, negatives)
    return (each.select("anchor", "positive", F.posexplode(window).alias("place", "negative"))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"),
                    (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score")))
