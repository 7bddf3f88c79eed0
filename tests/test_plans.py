"""Physical plans and hot keys: report plans stay in the JVM, filters and column pruning
reach the scan, the product master is broadcast, and operators stay correct when one
key carries a third of the rows."""

from __future__ import annotations

import contextlib
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from starforge.functions.keys import u
from starforge.operators.dedup import current_lines
from starforge.operators.pool import assign_from_pool
from starforge.operators.ranking import count_strictly_before, running_totals
from starforge.plans import publish, reports, sales, stock
from starforge.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_products_are_broadcast_and_columns_pruned(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = plan_of(sales.fiscal_year_sales(sales.price_lines(t.invoice_lines, t.products)))
    assert "BroadcastHashJoin" in plan
    lines_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<line_id")][0]
    assert "note" not in lines_scan and "delivery_lat" not in lines_scan


def test_stock_cover_bound_reaches_the_scan(spark, small_dir):
    plan = plan_of(stock.stock_cover(Tables(spark, small_dir).stock_moves))
    assert "LessThan(moved_at" in plan


def test_line_dedup_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(current_lines(Tables(spark, small_dir).invoice_lines))
    before_exchange = plan.split("Exchange")[0]
    assert "WindowGroupLimit" in before_exchange


def test_hot_copy_group_collapses(spark):
    # One line id carries a third of the rows as copies, with two versions.
    rows = [(1, "2024-01-01 00:00:00", 5)] * 3000 + [(1, "2024-02-01 00:00:00", 7)] * 100 + \
        [(i, "2024-01-01 00:00:00", i) for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "line_id long, loaded_at string, quantity int") \
        .withColumn("loaded_at", F.to_timestamp_ntz("loaded_at"))
    got = current_lines(df.repartition(8))
    assert got.count() == 6001
    assert got.filter("line_id = 1").first()["quantity"] == 7


def test_running_totals_with_a_hot_value(spark):
    rng = random.Random(3)
    rows = [(f"c{i:05d}", 0 if i % 3 == 0 else rng.randint(1, 50)) for i in range(9000)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = running_totals(df, [F.col("v").desc(), F.col("k").asc()], {"rank": None}).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {r["k"]: r["rank"] for r in got} == {k: i for i, (k, _) in enumerate(ordered, 1)}
    worse = {r["k"]: r["w"] for r in count_strictly_before(df, "v", False, "w", "n").collect()}
    zeros = sum(1 for _, v in rows if v == 0)
    assert all(worse[k] == 0 for k, v in rows if v == 0)
    assert all(worse[k] >= zeros for k, v in rows if v > 0)


def test_pool_with_a_hot_group(spark):
    # A third of the rows and most of the pool share one group.
    pool = spark.createDataFrame([("hot", f"m{i:04d}") for i in range(3000)] + [("cold", "x1"), ("cold", "x2")],
                                 "g string, m string")
    rows = spark.createDataFrame([(i, "hot" if i % 3 == 0 else "cold") for i in range(9000)], "id int, g string")
    got = assign_from_pool(rows, pool, [F.col("g")], ["g"], "m", u("id", "h"), "pick")
    picks = got.collect()
    assert len(picks) == 9000
    assert all(r["pick"].startswith("m") for r in picks if r["g"] == "hot")
    assert {r["pick"] for r in picks if r["g"] == "cold"} == {"x1", "x2"}
    assert len({r["pick"] for r in picks if r["g"] == "hot"}) > 500


def test_bucketed_current_lines_need_no_shuffle(spark, small_dir, tmp_path):
    from starforge.plans.mart import publish_current_lines, tables_with_current_lines
    stored = publish_current_lines(spark, small_dir, "current_lines_test", buckets=4, out=str(tmp_path))
    plan = plan_of(current_lines(stored).select("line_id", "quantity"))
    assert "Exchange" not in plan
    t = tables_with_current_lines(spark, small_dir, "current_lines_test")
    fast = reports.weekday_profile(t.invoice_lines).collect()
    plain = reports.weekday_profile(Tables(spark, small_dir).invoice_lines).collect()
    assert sorted(fast) == sorted(plain)


def test_sales_fact_looks_customers_up_per_invoice(spark, small_dir):
    nodes = plan_of(publish.sales_fact(Tables(spark, small_dir))).split("\n\n")
    columns = [int(re.search(r"Input \[(\d+)\]", n)[1]) for n in nodes if "Exchange" in n and "hashpartitioning(customer_id" in n and "_part" in n]
    assert columns and max(columns) <= 4
