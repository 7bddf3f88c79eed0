"""Unit tests of the column functions and operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.dates import fiscal_month, fiscal_quarter, fiscal_year, iso_weekday, tenure_years
from starforge.functions.keys import key_format, u
from starforge.functions.text import band, capitalize_first, classify, recode
from starforge.operators.conform import conform
from starforge.operators.dedup import current_lines, latest_per_key
from starforge.operators.joins import spread_lookup
from starforge.operators.pool import assign_from_pool, expand, sample_n
from starforge.operators.quality import check_unique, column_profile, orphan_counts
from starforge.operators.ranking import count_strictly_before, running_totals, sequence_numbers
from starforge.operators.weights import (assign_weighted, check_weights, cumulative_bounds,
                                         normalize_weights)
from starforge.plans.dimensions import route_quota
from starforge.plans.sales import price_lines


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_draw_matches_known_value(spark):
    assert one(spark, u(F.lit(7), "seg")) == pytest.approx(0.1858620331084644, abs=1e-15)


def test_draw_is_in_unit_interval(spark):
    df = spark.range(2000).select(u("id", "x").alias("u"))
    lo, hi = df.agg(F.min("u"), F.max("u")).first()
    assert 0 <= lo and hi < 1


def test_key_format_never_truncates(spark):
    assert one(spark, key_format("X-", F.lit(123), 2)) == "X-123"
    assert one(spark, key_format("CLI-", F.lit(7), 6)) == "CLI-000007"


def test_date_parts_of_new_year_2021(spark):
    d = F.lit(dt.date(2021, 1, 1))
    assert one(spark, iso_weekday(d)) == 5
    assert one(spark, F.weekofyear(d)) == 53
    assert one(spark, F.date_format(d, "EEEE")) == "Friday"


@pytest.mark.parametrize("day,expected", [
    (dt.date(2021, 1, 1), (2020, 7, 3)), (dt.date(2021, 6, 30), (2020, 12, 4)),
    (dt.date(2021, 7, 1), (2021, 1, 1))])
def test_fiscal_periods(spark, day, expected):
    d = F.lit(day)
    assert (one(spark, fiscal_year(d)), one(spark, fiscal_month(d)), one(spark, fiscal_quarter(d))) == expected


def test_tenure_counts_whole_years_of_365_days(spark):
    assert one(spark, tenure_years(F.lit(dt.date(2020, 1, 1)), "2020-12-31")) == 1
    assert one(spark, tenure_years(F.lit(None).cast("date"), "2020-12-31")) is None


def test_recode_keeps_unmapped_values(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    got = [r[0] for r in df.select(recode("c", {"a": "A"}, "OTHER")).collect()]
    assert got == ["A", "b", "OTHER"]


def test_classify_first_group_wins_and_is_case_sensitive(spark):
    groups = (("exec", ("Gerente", "Jefe")), ("mid", ("Supervisor",)))
    df = spark.createDataFrame([("Jefe Supervisor",), ("supervisor",), ("Supervisor",)], "t string")
    assert [r[0] for r in df.select(classify("t", groups, "other")).collect()] == ["exec", "other", "mid"]


def test_band_and_capitalize(spark):
    df = spark.createDataFrame([(-5.0,), (499.99,), (500.0,), (10000.0,), (None,)], "x double")
    got = [r[0] for r in df.select(band("x", ((500, "s"), (2000, "m")), "k", null_label="?")).collect()]
    assert got == ["s", "s", "m", "k", "?"]
    assert one(spark, capitalize_first(F.lit(" aCTIVO "))) == "Activo"


def test_conform_fills_missing_keeps_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([("x", None, 5)], "a string, b int, extra int")
    target = "a string, b int, s string, n int, d date, f boolean"
    once = conform(df, target)
    assert once.first().asDict() == {"a": "x", "b": None, "s": "", "n": 0, "d": dt.date(1900, 1, 1), "f": False}
    assert conform(once, target).collect() == once.collect()


def test_conform_fails_on_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(1000,)], "cluster_id int")
    with pytest.raises(Exception):
        conform(df, "cluster_id tinyint").collect()


def test_normalize_and_check_weights(spark):
    df = spark.createDataFrame([("g", "a", 1.0), ("g", "b", 1.0), ("g", "c", 2.0), (None, "z", None),
                                (None, "y", 3.0)], "g string, m string, w double")
    shares = {r["m"]: r["share"] for r in normalize_weights(df, "w", ["g"]).collect()}
    assert shares == {"a": 0.25, "b": 0.25, "c": 0.5, "z": 0.0, "y": 1.0}
    zero = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "m string, w double")
    with pytest.raises(Exception):
        normalize_weights(zero, "w").collect()
    assert [r["share"] for r in normalize_weights(zero, "w", on_zero="equal").collect()] == [0.5, 0.5]
    sums = spark.createDataFrame([("p", 1.013), ("q", 1.165)], "g string, w double")
    ok = {r["g"]: r["ok"] for r in check_weights(sums, "w", ["g"], 0.02).collect()}
    assert ok == {"p": True, "q": False}


def test_weighted_assignment_follows_the_weights(spark):
    weights = spark.createDataFrame([("A", 0.2), ("B", 0.0), ("C", 0.8)], "member string, w double")
    bounds = cumulative_bounds(weights, "member", "w")
    rows = spark.range(20000)
    got = assign_weighted(rows, bounds, u("id", "t"), "member", "pick")
    counts = {r["pick"]: r["count"] for r in got.groupBy("pick").count().collect()}
    assert set(counts) == {"A", "C"}
    assert counts["A"] / 20000 == pytest.approx(0.2, abs=0.02)
    assert got.count() == 20000


def test_weighted_assignment_is_repeatable_across_partitionings(spark):
    weights = spark.createDataFrame([("A", 1.0), ("B", 3.0)], "member string, w double")
    bounds = cumulative_bounds(weights, "member", "w")
    rows = spark.range(500)
    a = assign_weighted(rows.repartition(7), bounds, u("id", "t"), "member", "pick")
    b = assign_weighted(rows.coalesce(1), bounds, u("id", "t"), "member", "pick")
    assert sorted(a.collect()) == sorted(b.collect())


def test_pool_assignment_picks_members_of_the_group(spark):
    pool = spark.createDataFrame([("x", "p1"), ("x", "p2"), ("y", "p3")], "g string, m string")
    rows = spark.createDataFrame([(i, g) for i, g in enumerate(["x"] * 50 + ["y"] * 5 + ["z", None])],
                                 "id int, g string")
    got = assign_from_pool(rows, pool, [F.col("g")], ["g"], "m", u("id", "p"), "pick").collect()
    assert len(got) == 57
    for r in got:
        if r["g"] == "x":
            assert r["pick"] in ("p1", "p2")
        elif r["g"] == "y":
            assert r["pick"] == "p3"
        else:
            assert r["pick"] is None
    assert {r["pick"] for r in got if r["g"] == "x"} == {"p1", "p2"}


def test_expand_slots(spark):
    df = spark.createDataFrame([("a", 0), ("b", 3), ("c", 38), ("d", -2)], "k string, n int")
    counts = {r["k"]: r["count"] for r in expand(df, "n", cap=2).groupBy("k").count().collect()}
    assert counts == {"b": 2, "c": 2}
    assert expand(df.filter("k = 'b'"), "n").count() == 3


def test_sequence_numbers_have_no_gaps_and_ignore_partitioning(spark):
    keys = [f"K{random.Random(i).randint(0, 10**9):010d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    got = sequence_numbers(df, [F.col("k").asc()], "seq").collect()
    by_key = {r["k"]: r["seq"] for r in got}
    assert [by_key[k] for k in sorted(keys)] == list(range(1, 3001))


def test_running_totals_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"c{i:04d}", rng.choice([0, 5, 5, 10, rng.randint(1, 1000)])) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = running_totals(df, [F.col("v").desc(), F.col("k").asc()], {"run": F.col("v"), "rank": None},
                         totals=True).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    expect, acc = {}, 0
    for i, (k, v) in enumerate(ordered, 1):
        acc += v
        expect[k] = (acc, i)
    assert {r["k"]: (r["run"], r["rank"]) for r in got} == expect
    assert {r["run_total"] for r in got} == {sum(v for _, v in rows)}


def test_count_strictly_before_handles_ties(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", 3)], "k string, v int")
    got = {r["k"]: (r["w"], r["n"]) for r in count_strictly_before(df, "v", False, "w", "n").collect()}
    assert got == {"a": (0, 5), "b": (0, 5), "c": (2, 5), "d": (3, 5), "e": (3, 5)}


def test_latest_version_and_current_lines(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, t0, 5), (1, t1, 7), (1, t1, 7), (2, t0, 3)]
    df = spark.createDataFrame(rows, "line_id long, loaded_at timestamp_ntz, quantity int")
    got = sorted((r["line_id"], r["quantity"]) for r in current_lines(df).collect())
    assert got == [(1, 7), (2, 3)]
    assert latest_per_key(df, ["line_id"], "loaded_at").count() == 2


def test_sample_is_repeatable_and_bounded(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("k"))
    a = [r["k"] for r in sample_n(df, 10, u("k", "s"), "k").collect()]
    b = [r["k"] for r in sample_n(df.repartition(5), 10, u("k", "s"), "k").collect()]
    assert a == b and len(set(a)) == 10
    assert sample_n(df, 1000, u("k", "s"), "k").count() == 100


def test_unique_check_profile_and_orphans(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (None, "c")], "k int, v string")
    r = check_unique(df, ["k"]).first()
    assert (r["rows"], r["distinct_keys"], r["repeated_keys"], r["extra_rows"], r["is_unique"]) == \
        (5, 3, 2, 2, False)
    prof = {x["column_name"]: (x["rows"], x["nulls"], x["repeated_rows"]) for x in column_profile(df, "t").collect()}
    assert prof == {"k": (5, 2, 1), "v": (5, 1, 1)}
    parent = spark.createDataFrame([(1,)], "k int")
    references = [("df", "k", "parent", "k"), ("parent", "k", "df", "k")]
    assert [tuple(r) for r in orphan_counts({"df": df, "parent": parent}, references).orderBy("table_name").collect()] == \
        [("df", "k", 1), ("parent", "k", 0)]


def test_a_null_moves_no_value_to_another_column(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("a", None)], "x string, y string")
    assert {(r["column_name"], r["nulls"], r["repeated_rows"]) for r in column_profile(df, "t").collect()} == \
        {("x", 1, 1), ("y", 2, 1)}


def test_rows_of_a_frequent_key_are_spread_over_tasks(spark):
    rows = spark.range(3000).select(F.col("id").alias("line"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"))
    lookup = spark.range(1500).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    earlier = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = spread_lookup(rows, lookup, "k", "line", parts=64)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        got = {(r.line, r.k, r.v) for r in joined.collect()}
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)
    assert max(sizes) < 500 and joined.columns == ["line", "k", "v"]
    keys = [(n, 0 if n % 3 == 0 else n) for n in range(3000)]
    assert got == {(n, k, 2 * k if k < 1500 else None) for n, k in keys}


def test_copies_of_a_lookup_are_never_broadcast(spark):
    rows = spark.range(30).select(F.col("id").alias("line"), (F.col("id") % 7).alias("k"))
    joined = spread_lookup(rows, spark.range(5).select(F.col("id").alias("k"), F.lit(1).alias("v")), "k", "line")
    assert joined.count() == 30
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_route_quota_examples(spark):
    cases = [("A", 3, 2000), ("B", 17, 2000), ("C", 30, 2000), ("D", 30, None), ("E", 30, 100)]
    dcs = spark.createDataFrame([(c,) for c, _, _ in cases], "dc_id string")
    depots = spark.createDataFrame([(c, p) for c, _, p in cases], "site_id string, pallets int")
    vehicles = spark.createDataFrame([(c, "Operativo") for c, n, _ in cases for _ in range(n)],
                                     "dc_id string, status string")
    sellers = spark.createDataFrame([(c,) for c, _, _ in cases], "dc_id string")
    got = {r["dc_id"]: r["route_count"] for r in route_quota(dcs, depots, vehicles, sellers).collect()}
    assert got == {"A": 10, "B": 34, "C": 40, "D": 60, "E": 10}


def test_priced_line_example(spark):
    lines = spark.createDataFrame(
        [(1, "F1", dt.date(2024, 1, 1), " sku-1 ", 3, dt.datetime(2024, 1, 1))],
        "line_id long, invoice_no string, sold_date date, sku string, quantity int, loaded_at timestamp_ntz")
    products = spark.createDataFrame(
        [("SKU-1", "p", "b", "c", "f", 1.0, "pk", 1, Decimal("90.00"), None, 1.0, True, None)],
        T.StructType([T.StructField(n, t) for n, t in [
            ("sku", T.StringType()), ("product_name", T.StringType()), ("brand", T.StringType()),
            ("category", T.StringType()), ("flavour", T.StringType()), ("litres", T.DoubleType()),
            ("package", T.StringType()), ("units_per_case", T.IntegerType()),
            ("list_price", T.DecimalType(10, 2)), ("unit_cost", T.DecimalType(10, 2)),
            ("sales_weight", T.DoubleType()), ("is_active", T.BooleanType()), ("image_url", T.StringType())]]))
    r = price_lines(lines, products).first()
    assert (r["gross"], r["vat_amount"], r["net"]) == (Decimal("270.00"), Decimal("48.60"), Decimal("256.50"))
    assert r["sku"] == "SKU-1"


def test_join_patterns(spark):
    from starforge.functions.text import matches_any
    from starforge.operators.joins import (count_where, enrich, flatten, keep_matching, members,
                                           split_by_parent)
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, k string")
    lookup = spark.createDataFrame([("a", 10)], "k string, v int")
    got = {r["id"]: r["v"] for r in enrich(rows, lookup, ["k"], {"v": 0}).collect()}
    assert got == {1: 10, 2: 0, 3: 0}
    ok, missing = split_by_parent(rows, lookup, ["k"])
    assert [r["id"] for r in ok.collect()] == [1] and sorted(r["id"] for r in missing.collect()) == [2, 3]
    assert keep_matching(rows, lookup, ["k"]).count() == 1
    nested = spark.createDataFrame([("d", ["x", "y"]), ("e", None), ("f", [])], "d string, items array<string>")
    flat = [(r["d"], r["position"], r["item"]) for r in flatten(nested, "items", "item").collect()]
    assert flat == [("d", 0, "x"), ("d", 1, "y")]
    grp = spark.createDataFrame([("m", "s2"), ("m", "s1"), ("m", "s1"), (None, "s3")], "g string, s string")
    assert [tuple(r) for r in members(grp, ["g"], "s").collect()] == [("m", ["s1", "s2"])]
    counts = count_where(rows, [], {"has_k": F.col("k").isNotNull(), "big": F.col("id") > 1}).first()
    assert (counts["has_k"], counts["big"]) == (2, 2)
    text = spark.createDataFrame([("Gerente de Ventas",), ("SUPERVISOR",), ("Chofer",), ("a.b",)], "t string")
    assert [r[0] for r in text.select(matches_any("t", ["gerente", "supervisor", "."])).collect()] == \
        [True, True, False, True]


def test_outputs_are_kept_apart_per_input_folder(spark, tmp_path):
    from starforge.session import dataset_output
    from starforge.sources.sinks import store
    a = dataset_output(spark, "/data/one/sf1")
    b = dataset_output(spark, "/data/two/sf1")
    assert a != b and a.rsplit("/", 1)[-1].startswith("sf1-")
    assert dataset_output(spark, "/data/one/sf1", str(tmp_path)) == str(tmp_path)
    df = spark.createDataFrame([(1, Decimal("2.50"))], "k int, v decimal(18,2)")
    stored = store(spark, df, "t", str(tmp_path))
    assert stored.schema == df.schema and stored.collect() == df.collect()
    again = store(spark, df, "t", str(tmp_path))
    assert again.count() == 1


def test_count_strictly_worse_for_several_metrics(spark):
    from starforge.operators.ranking import count_strictly_worse
    rng = random.Random(11)
    rows = [(f"c{i:03d}", rng.randint(0, 9), rng.randint(1, 4), Decimal(rng.randint(0, 5)) / 2) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, r int, f long, m decimal(18,2)")
    got = {x["k"]: (x["rw"], x["fw"], x["mw"], x["n"]) for x in count_strictly_worse(
        df, {"rw": ("r", True), "fw": ("f", False), "mw": ("m", False)}, "n").collect()}
    for k, r, f, m in rows:
        expect = (sum(1 for x in rows if x[1] > r), sum(1 for x in rows if x[2] < f),
                  sum(1 for x in rows if x[3] < m), len(rows))
        assert got[k] == expect
