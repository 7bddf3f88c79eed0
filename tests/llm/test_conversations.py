"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from starforge.llm import conversations
from starforge.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
OPTIONS = [("", ""), ("I", "u"), ("I", "a")]


def expected(rows):
    """Faults and the least (cost, audit, roles, texts), by trying every combination of edits."""
    seen, faults, choices = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, [[(5 * len(a), a, r, None) for a, r in OPTIONS]]
    for role, text in rows:
        fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen else
                 "truncated" if text.strip()[-1] not in ".!?" else None)
        seen.add((role, text))
        own = [(2, "D", "", None)]
        if fault:
            faults[fault] += 1
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            own += [(extra, "K", role[0], text), (extra + 1, "R", "u", text), (extra + 1, "R", "a", text)]
        choices += [own, choices[0]]
    best = min((sum(c[0] for c in way), "".join(c[1] for c in way), way) for way in itertools.product(*choices)
               if re.fullmatch("(s?(ua)+)?", "".join(c[2] for c in way)))
    return faults, best[0], best[1], [(c[2], c[3] or "") for c in best[2] if c[2]]


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_the_cheapest_repair_is_found(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    rng = random.Random(5)
    talks = {n: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                  rng.choice(["a.", "b!", "c?", "d", " \t", f"e{rng.random()}.\n", f"f{rng.random()}.", f"g{rng.random()}."]))
                 for _ in range(rng.randint(1, 4))] for n in range(60)}
    table = spark.createDataFrame([(n, 2 * k, *row) for n, talk in talks.items() for k, row in enumerate(talk)], SCHEMA)
    found = repair_conversations(table.repartition(5))
    turns = {}
    for r in sorted(found.turns.collect(), key=lambda r: (r.conv_id, r.place)):
        turns.setdefault(r.conv_id, []).append((r.place, r.role[0], r.text))
    rows = {r.conv_id: r for r in found.conversations.collect()}
    assert set(rows) == set(talks)
    for n, talk in talks.items():
        faults, cost, audit, kept = expected(talk)
        assert (rows[n].cost, rows[n].audit) == (cost, audit), talk
        assert {c: rows[n][c] for c in faults} == faults
        assert rows[n].gaps == len(talk) - 1
        assert rows[n].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert turns.get(n, []) == [(k, *turn) for k, turn in enumerate(kept)]


def test_odd_rows_and_one_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_BITS", 6)
    long = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1000)]
    repeated = [(2, 7, "user", "Again.")] * 500 + [(2, 8, "assistant", "Yes.")]
    odd = [(None, None, None, None), (None, None, "user", "Hello."), (3, None, "", "Who?"), (3, 4, "assistant", "I.")]
    table = spark.createDataFrame(long + repeated + odd, SCHEMA).selectExpr("*", "'x' chunk", "1 at")
    found = repair_conversations(table)
    rows = {r.conv_id: r for r in found.conversations.collect()}
    assert (rows[1].audit, rows[1].cost, rows[1].gaps, rows[1].illegal) == ("K" * 1000, 0, 0, 0)
    assert (rows[2].audit, rows[2].duplicate, rows[2].illegal, rows[2].gaps) == ("K" + "D" * 499 + "K", 499, 499, 0)
    assert (rows[None].audit, rows[None].gaps, rows[None].blank) == ("DD", 0, 1)
    assert (rows[3].audit, rows[3].cost) == ("RK", 1)
    assert found.turns.count() == 1004
    assert repair_conversations(table.limit(0)).conversations.count() == 0
    assert repair_conversations(table.limit(0)).turns.count() == 0
