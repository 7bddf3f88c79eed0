"""Removal of repeated strings against a look at every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starforge.llm.strings import remove_repeated_strings

SCHEMA = "doc_id long, text string"


def expected(texts, size):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in data for i in range(len(t) - size + 1))
    found = []
    for t in data:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return found


def texts(size, seed=2):
    """Invented texts that share passages just below, at and above ``size`` bytes, in every surrounding."""
    rng = random.Random(seed)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [word(n) for n in (size - 9, size - 1, size, size + 1, 2 * size, 5 * size)]
    found = [word(rng.randint(0, 3 * size)) + rng.choice(shared)[rng.randint(0, 3):] + word(rng.randint(0, 2 * size))
             for _ in range(60)]
    found += [found[3]] * 30 + [None, "", "é", "x" * (3 * size), "ab" * size, word(40 * size), shared[2], shared[2]]
    # Near copies: a change cuts a long repeat in two.
    return found + [found[7][:k] + "#" + found[7][k + 1:] for k in range(0, len(found[7]), 5)]


@pytest.mark.parametrize("size, bucket_bytes", [(24, 2000), (40, 10 ** 9), (57, 3000), (200, 20_000)])
def test_every_repeated_window_goes(spark, size, bucket_bytes):
    rows = texts(size)
    table = spark.createDataFrame(list(enumerate(rows)), SCHEMA).selectExpr("*", "'x' bucket", "doc_id % 3 number")
    got = remove_repeated_strings(table.repartition(5), size, carry=["number"], bucket_bytes=bucket_bytes).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for k, want in enumerate(expected(rows, size)):
        r = by_id[k]
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == want, (k, rows[k])
        assert r.number == k % 3


def test_equal_ids_and_no_rows(spark):
    rows = [(None, "y" * 30 + "z"), (1, "y" * 29), (1, None), (1, "a" * 23)]
    found = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA), 24)
    assert sorted((r.doc_id or 0, bytes(r.kept), r.n_removed) for r in found.collect()) == [
        (0, b"z", 30), (1, b"", 0), (1, b"", 29), (1, b"a" * 23, 0)]
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="under 24"):
        remove_repeated_strings(spark.createDataFrame([], SCHEMA), 10)
