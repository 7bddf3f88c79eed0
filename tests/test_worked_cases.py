"""Small cases worked out by hand. Their lines are made up from one line of the test tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starforge.functions.money import mean_money
from starforge.plans import reports, sales
from starforge.plans.dimensions import build_promotions
from starforge.plans.planning import VISIT_DAYS, route_visit_days
from starforge.sources.tables import Tables
from starforge.streaming.invoice_stream import stream_daily_sales


@pytest.fixture(scope="module")
def line(spark, small_dir):
    """One sales line of a known product."""
    t = Tables(spark, small_dir)
    first = t.products.orderBy("sku").limit(1).select("sku").first()[0]
    return t.invoice_lines.orderBy("line_id").limit(1).withColumn("sku", F.lit(first)).cache()


def lines(line, rows):
    """Copies of ``line`` with the given column values."""
    out = None
    for number, values in enumerate(rows):
        row = line.withColumns({"line_id": F.lit(number).cast("bigint"),
                                **{c: F.lit(v).cast(line.schema[c].dataType) for c, v in values.items()}})
        out = row if out is None else out.unionByName(row)
    return out


def test_a_mean_is_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("20100.99"), 20001), (Decimal("-0.03"), 2), (Decimal("1.01"), 2), (None, 0)],
                                 "total decimal(18,2), n long")
    # 20100.99 / 20001 is 1.0049997...
    assert [r[0] for r in rows.select(mean_money("total", "n")).collect()] == \
        [Decimal("1.00"), Decimal("-0.02"), Decimal("0.51"), None]


def test_the_no_promotion_member_comes_first(spark, small_dir):
    ids = [r.promo_id for r in build_promotions(Tables(spark, small_dir).rule_values).collect()]
    assert ids[0] == "PROM-000" and ids == sorted(ids) and len(ids) > 1


def test_skus_outside_the_catalogue_are_projected(line):
    sold = lines(line, [{"sku": " new-1 ", "sold_date": "2025-03-01", "quantity": 24, "unit_price": "2"}])
    rows = {(r.scenario, r.month): (r.sku, r.units, r.value) for r in reports.projection(sold).collect()}
    assert len(rows) == 36
    sku, units, value = rows["base", 3]
    assert (sku, round(units, 9), round(value, 9)) == ("NEW-1", 2.0, 4.0)


def test_open_lines_of_a_partly_paid_invoice_stay_open(spark, small_dir, line):
    t = Tables(spark, small_dir)
    base = {"invoice_no": "F1", "sold_date": "2025-12-01", "unit_price": "10", "quantity": 1, "discount_pct": 0}
    sold = lines(line, [{**base, "invoice_status": "paid"}, {**base, "invoice_status": "issued"}])
    fact = sales.margin_waterfall(sold, t.products, t.tax_rules)
    (row,) = sales.receivables_aging(fact).collect()
    assert row.invoices == 1
    assert row.payable == fact.filter("line_id = 1").select(F.col("net") + F.col("excise") + F.col("vat")).first()[0]


def test_a_line_corrected_to_another_month_leaves_the_old_one(spark, line, tmp_path):
    landing, at = f"{tmp_path}/landing", dt.datetime(2025, 3, 1)
    for day, loaded in (("2025-01-15", at), ("2025-02-15", at + dt.timedelta(days=1))):
        sold = line.withColumns({"sold_date": F.lit(day).cast("date"), "loaded_at": F.lit(loaded).cast("timestamp_ntz")})
        sold.write.mode("append").parquet(landing)
        daily = stream_daily_sales(spark, landing, f"{tmp_path}/lines", f"{tmp_path}/daily", f"{tmp_path}/progress")
    assert [str(r.sold_date) for r in daily.collect()] == ["2025-02-15"]


def test_routes_get_every_pattern_of_their_frequency(spark):
    routes = spark.createDataFrame([(f"R{k}", "D1", f) for f in VISIT_DAYS for k in range(100)],
                                   "route_id string, dc_id string, frequency string")
    rows = route_visit_days(routes).collect()
    for frequency, patterns in VISIT_DAYS.items():
        own = [r for r in rows if r.frequency == frequency]
        assert {tuple(r.visit_days) for r in own} == {tuple(p) for p in patterns}
        assert all(r.visits_per_week == len(r.visit_days) for r in own)
    assert rows == route_visit_days(routes).collect()
