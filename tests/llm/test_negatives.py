"""Hard negatives against a search of every window on its own."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import negatives
from starforge.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label string, vector array<long>"


def labelled_vectors(n=300, seed=3):
    """Invented vectors of which a third are equal, so that many scores tie."""
    rng = np.random.default_rng(seed)
    rows = [(int(i), f"l{rng.integers(0, 4)}", (rng.integers(-3, 8, 5)).tolist()) for i in rng.permutation(n)]
    return [(i, label, rows[0][2]) if i % 3 == 0 else (i, label, v) for i, label, v in rows]


def expected(rows, every, positives=5, count=3):
    found = set()
    for a, own, x in rows:
        if a % every:
            continue
        ranked = sorted((-int(np.dot(x, v)), i, label) for i, label, v in rows if i != a)
        for p, i, _ in [r for r in ranked if r[2] == own][:positives]:
            fits = [(s, j) for s, j, label in ranked if label != own and 50 * -p <= 100 * -s <= 95 * -p][:count]
            found |= {(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("per_block", [40, 100_000])
def test_every_window_is_answered(spark, monkeypatch, per_block):
    monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", per_block)
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", per_block)
    monkeypatch.setattr(negatives, "TILE", 25)
    rows = labelled_vectors()
    odd = [(None, "l1", [9] * 5), (7000, None, [9] * 5), (7010, "l1", None), (7020, "l1", [9, 9, None, 9, 9]),
           rows[0], rows[0]]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("an extra column"))
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected(rows, 10)


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, F.lit(True)).count() == 0
    # One positive of score 10: of the others only the one of score 9 lies in the window.
    few = spark.createDataFrame([(0, "a", [10]), (1, "a", [1]), (2, "b", [1]), (3, "b", [0])], SCHEMA)
    assert hard_negatives(few, F.col("vec_id") == 0).count() == 0
    few = spark.createDataFrame([(0, "a", [1]), (1, "a", [10]), (2, "b", [9]), (3, "b", [4]), (4, "b", [10])], SCHEMA)
    assert [tuple(r) for r in hard_negatives(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 10, 9)]


def test_vectors_that_cannot_be_scored_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        hard_negatives(spark.createDataFrame([(0, "a", [10 ** 9])], SCHEMA), F.lit(True))
    with pytest.raises(ValueError, match="from 1 to 2"):
        hard_negatives(spark.createDataFrame([(0, "a", [1]), (1, "a", [1, 2])], SCHEMA), F.lit(True))
