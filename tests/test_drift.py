"""Drift of monthly loads against exact shares of all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from starforge.plans import drift
from starforge.sources.tables import Tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drift_is_close_to_the_exact_one(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    got = {(r.load_month, r.column_name): r for r in drift.run_load_drift_report(spark, root, str(tmp_path)).collect()}
    lines = pd.DataFrame([r.asDict() for r in Tables(spark, root).invoice_lines.where("loaded_at is not null").collect()])
    month = lines["loaded_at"].dt.to_period("M")
    assert len(got) == month.nunique() * len(lines.columns)
    for m in sorted(month.unique()):
        now, past = lines[month == m], lines[month < m]
        for c in lines.columns:
            r, own, old = got[m.start_time.date(), c], now[c].dropna(), past[c].dropna()
            assert (r.rows, r.nulls) == (len(now), len(now) - len(own))
            assert abs(r.distinct_values - own.nunique()) <= 0.05 * own.nunique()
            if not len(own) or not len(old) or c not in drift.NUMBERS + drift.CODES:
                assert r.drift is None
            elif c in drift.NUMBERS:
                own, old = np.sort(own.astype(float)), np.sort(old.astype(float))
                at = np.concatenate([own, old])
                exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(old, at, "right") / len(old)).max()
                assert r.drift == pytest.approx(exact, abs=0.02)
            else:
                shares = own.value_counts(normalize=True).sub(old.value_counts(normalize=True), fill_value=0)
                assert r.drift == pytest.approx(shares.abs().sum() / 2, abs=1e-9)


def test_stored_loads_are_not_read_again(spark, small_dir, tmp_path, monkeypatch):
    before = drift.run_load_drift_report(spark, small_dir, str(tmp_path)).collect()
    seen = []
    monkeypatch.setattr(drift, "summarize_loads", lambda lines, real=drift.summarize_loads: seen.append(lines.count()) or real(lines))
    after = drift.run_load_drift_report(spark, small_dir, str(tmp_path)).collect()
    assert seen == [0]
    # Merging rank sketches leaves a little to chance.
    assert {r[:5]: r.drift for r in after} == pytest.approx({r[:5]: r.drift for r in before}, abs=0.01)
