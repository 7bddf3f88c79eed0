"""Stops and corrections in the incremental jobs. Their lines are made up from one line of the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starforge.sources.tables import Tables
from starforge.streaming import invoice_stream
from starforge.streaming.invoice_stream import read_daily_sales, stream_daily_sales
from starforge.streaming.upsert import append_batch, compact, read_latest

FIRST_DAY = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def line(spark, small_dir):
    return Tables(spark, small_dir).invoice_lines.orderBy("line_id").limit(1).cache()


def version(line, number, day, loaded):
    """Line ``number`` sold on ``day``, as it arrived ``loaded`` days after the first one."""
    return line.withColumns({"line_id": F.lit(number).cast("bigint"), "sold_date": F.lit(day).cast("date"),
                             "quantity": F.lit(2), "sold_at": F.lit(FIRST_DAY).cast("timestamp_ntz"),
                             "loaded_at": F.lit(FIRST_DAY + dt.timedelta(days=loaded)).cast("timestamp_ntz")})


def totals(daily):
    return {str(r.sold_date): (r.lines, r.units, r.late_lines) for r in daily.collect()}


def files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_batch_leaves_stored_files_alone(spark, line, tmp_path):
    table = str(tmp_path)
    append_batch(version(line, 1, "2025-01-15", 0).union(version(line, 2, "2025-01-15", 0)), table)
    before = {f: os.path.getmtime(f) for f in files(table)}
    append_batch(version(line, 1, "2025-02-15", 1), table)
    assert before.items() <= {f: os.path.getmtime(f) for f in files(table)}.items()
    assert {(r.line_id, str(r.sold_date)) for r in read_latest(spark, table, line.schema).collect()} == \
        {(1, "2025-02-15"), (2, "2025-01-15")}


def test_a_compaction_that_was_stopped_changes_nothing(spark, line, tmp_path, monkeypatch):
    table = str(tmp_path)
    append_batch(version(line, 1, "2025-01-15", 0), table)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact(spark, table, line.schema)
    append_batch(version(line, 1, "2025-02-15", 1), table)
    for _ in range(2):
        assert [str(r.sold_date) for r in read_latest(spark, table, line.schema).collect()] == ["2025-02-15"]
        compact(spark, table, line.schema)


@pytest.mark.parametrize("stop_after", ["lines", "totals"])
@pytest.mark.parametrize("compact_every", [1, 100])
def test_a_correction_counts_once_after_a_stop(spark, line, tmp_path, monkeypatch, stop_after, compact_every):
    landing = f"{tmp_path}/landing"
    args = (spark, landing, f"{tmp_path}/lines", f"{tmp_path}/daily", f"{tmp_path}/progress", None, compact_every)
    version(line, 1, "2025-01-15", 0).union(version(line, 2, "2025-01-15", 0)).write.mode("append").parquet(landing)
    assert totals(stream_daily_sales(*args)) == {"2025-01-15": (2, 4, 0)}

    version(line, 1, "2025-02-15", 1).union(version(line, 3, "2025-02-15", 40)).write.mode("append").parquet(landing)
    write = invoice_stream.write_table

    def stopped_write(*given, **named):
        if stop_after == "totals":
            write(*given, **named)
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(invoice_stream, "write_table", stopped_write)
        with pytest.raises(Exception, match="stopped"):
            stream_daily_sales(*args)
    expected = {"2025-01-15": (1, 2, 0), "2025-02-15": (1, 2, 1)}
    assert totals(stream_daily_sales(*args)) == expected
    assert totals(read_daily_sales(spark, f"{tmp_path}/daily")) == expected
