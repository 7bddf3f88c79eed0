"""Weight tables that must meet two sets of totals at once."""

from __future__ import annotations

from collections import defaultdict

import pytest

from starforge.operators.weights import fit_margins
from starforge.plans.targets import run_customer_target_mix
from starforge.sources.tables import Tables

SCHEMA = "a string, b string, x double, ta double, tb double"


def fit(spark, rows):
    rows = [(a, b, *[x if x is None else float(x) for x in numbers]) for a, b, *numbers in rows]
    return {(r.a, r.b): r.x for r in fit_margins(spark.createDataFrame(rows, SCHEMA), "x", "a", "ta", "b", "tb").collect()}


def test_both_totals_are_met_and_odds_kept(spark):
    got = fit(spark, [("r", "s", 1, 30, 20), ("r", "t", 2, 30, 80), ("q", "s", 3, 70, 20), ("q", "t", 4, 70, 80)])
    assert got["r", "s"] + got["r", "t"] == pytest.approx(30) and got["r", "s"] + got["q", "s"] == pytest.approx(20)
    # Factors of rows and columns leave the odds ratio of the cells as it was.
    assert got["r", "s"] * got["q", "t"] / got["r", "t"] / got["q", "s"] == pytest.approx(1 * 4 / (2 * 3))
    assert fit(spark, []) == {}


@pytest.mark.parametrize("rows, message", [
    ([("r", "s", 1, 5, 6)], "add up"), ([("r", "s", 1, -5, -5)], "negative"), ([("r", "s", 1, None, 5)], "missing"),
    ([("r", "s", 0, 5, 5), ("r", "t", 0, 5, 0), ("q", "t", 1, 0, 0)], "can't be met")])
def test_impossible_totals_are_refused(spark, rows, message):
    with pytest.raises(ValueError, match=message):
        fit(spark, rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_targets_meet_weights_and_shares(spark, folder, request):
    root = request.getfixturevalue(folder)
    t = Tables(spark, root)
    rows = run_customer_target_mix(spark, root).collect()
    weights = {r.province_id: r.weight for r in t.provinces.collect()}
    rules = t.rule_values.collect()
    shares = {r.member.strip(): r.value for r in rules if r.rule == "channel"}
    total = max((r.member, r.value) for r in rules if r.rule == "customer_target")[1]
    assert len(rows) == len(weights) * len(shares) and sum(r.active for r in rows) > 0
    areas, channels = defaultdict(float), defaultdict(float)
    for r in rows:
        areas[r.province_id] += r.target
        channels[r.channel] += r.target
    for found, wanted in ((areas, weights), (channels, shares)):
        assert found == pytest.approx({k: total * w / sum(wanted.values()) for k, w in wanted.items()}, rel=1e-7)
