"""Jobs whose results are open (allocations, approximations, models) or incremental,
checked against brute-force computations, invariants and round trips."""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from starforge.plans import dimensions, publish, workforce
from starforge.sources import ingest
from starforge.sources.tables import Tables, read_table, schema_of
from starforge.streaming.invoice_stream import daily_sales, stream_daily_sales, stream_latest_lines
from starforge.streaming.stock_stream import stream_stock_balance
from starforge.streaming.upsert import append_batch, compact, read_latest
from tests.oracle import duck, rows_of


def pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


@pytest.fixture(scope="module")
def dims(spark, odd_dir):
    t = Tables(spark, odd_dir)
    d = dimensions.parent_dimensions(t)
    return t, d, dimensions.sellers_of(t), dimensions.vehicles_of(t)


def test_employees_keep_one_row_per_id_and_valid_centres(spark, dims):
    t, d, _, _ = dims
    emp = pdf(d["employees"])
    assert emp["employee_id"].is_unique
    assert set(emp["employee_id"]) == {r[0] for r in t.staff.select("employee_id").distinct().collect()}
    dcs = pdf(d["dcs"])
    assert set(emp["dc_id"]) <= set(dcs["dc_id"])
    region = dict(zip(dcs["dc_id"], dcs["region"].str.lower()))
    prov = pdf(t.provinces)
    home_region = dict(zip(prov["province_id"], prov["region"].str.strip().str.lower()))
    staff = pdf(t.staff.dropDuplicates(["employee_id"]))
    given = dict(zip(staff["employee_id"], staff["dc_id"]))
    for _, r in emp.iterrows():
        if given.get(r["employee_id"]) in region:
            continue
        hr = home_region.get(r["home_province_id"])
        if hr in set(region.values()):
            assert region[r["dc_id"]] == hr
    assert set(emp["status"].dropna()) <= {"Activo", "Inactivo", "Licencia"}


def test_sellers_are_active_commercial_staff_with_local_managers(spark, dims):
    _, d, sellers, _ = dims
    s = pdf(sellers)
    emp = pdf(d["employees"]).set_index("employee_id")
    pos = pdf(d["positions"]).set_index("position_key")
    assert s["seller_id"].is_unique
    for _, r in s.iterrows():
        e = emp.loc[r["seller_id"]]
        assert e["status"] == "Activo" and bool(pos.loc[e["position_key"], "is_commercial"])
        if r["manager_id"] is not None and not (isinstance(r["manager_id"], float)):
            mgr = s.set_index("seller_id").loc[r["manager_id"]]
            assert mgr["dc_id"] == r["dc_id"]
            assert any(k in mgr["title"].lower() for k in ("gerente", "supervisor"))
        if any(k in r["title"].lower() for k in ("gerente", "supervisor")):
            assert r["visits_per_day"] == 0


def test_vehicles_get_a_model_from_the_right_mix(spark, dims):
    t, _, _, vehicles = dims
    v = pdf(vehicles)
    assert len(v) == t.fleet.count()
    mix = pdf(t.rule_values.filter("rule = 'model_mix' AND value > 0"))
    allowed = set(mix["member"])
    assert v["model"].notna().all()
    assert set(v.loc[v["model_allocated"], "model"]) <= allowed
    assert (v["expected_km"] == v["age_years"] * 20000).all()


def test_routes_use_members_of_their_centre(spark, dims):
    t, d, sellers, vehicles = dims
    quota = dimensions.route_quota(d["dcs"], t.depots, vehicles, sellers)
    routes = pdf(dimensions.build_routes(quota, d["dcs"], t.provinces, vehicles, sellers))
    q = pdf(quota)
    expected = int(q.loc[q["covered"], "route_count"].sum())
    assert len(routes) == expected and routes["route_id"].is_unique
    veh = pdf(vehicles)
    sel = pdf(sellers)
    for _, r in routes.iterrows():
        assert veh.set_index("vehicle_id").loc[r["vehicle_id"], "dc_id"] == r["dc_id"]
        assert sel.set_index("seller_id").loc[r["seller_id"], "dc_id"] == r["dc_id"]
        assert r["km"] >= 5 and r["frequency"] in ("Diario", "Interdiario", "Semanal")
        assert r["speed_kmh"] in (20, 30, 50, 70)


def test_publish_star_stores_every_table_and_reruns_the_same(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["table_name"]: r["stored_rows"] for r in publish.run_publish_star(spark, odd_dir, out).collect()}
    assert set(first) == set(publish.STAR_TABLES)
    second = {r["table_name"]: r["stored_rows"] for r in publish.run_publish_star(spark, odd_dir, out).collect()}
    assert first == second
    assert os.path.isdir(os.path.join(out, "star", "routes"))


def test_team_members_and_tenure_bands(spark, dims):
    _, d, sellers, vehicles = dims
    teams = pdf(workforce.team_members(sellers))
    s = pdf(sellers)
    for _, r in teams.iterrows():
        members = sorted(s.loc[s["manager_id"] == r["manager_id"], "seller_id"].unique())
        assert list(r["members"]) == members and r["team_size"] == len(members)
    bands = pdf(workforce.tenure_bands(d["employees"]))
    assert bands["employees"].sum() == d["employees"].count()
    book = pdf(workforce.book_value(vehicles))
    for _, r in book.dropna(subset=["depreciation"]).iterrows():
        assert 0 <= r["accumulated"] <= r["purchase_value"]


def _ranks_ok(values, value, p, slack):
    values = sorted(round(float(v), 2) for v in values)
    value = round(float(value), 2)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n + 1e-9


def test_goal_attainment_probabilities(spark, small_dir):
    got = pdf(workforce.run_goal_attainment_forecast(spark, small_dir))
    p = got["probability"].dropna()
    assert ((p >= 0) & (p <= 1)).all()


def test_ingest_refuses_a_file_with_other_columns(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = f"{scratch}/bad"
    read_table(spark, small_dir, "invoice_lines").withColumn("quantity", F.col("quantity").cast("string")) \
        .limit(5).write.parquet(bad)
    out = f"{scratch}/out"
    accepted = ingest.ingest_invoice_lines(
        spark, [f"{small_dir}/invoice_lines.parquet", bad], read_table(spark, small_dir, "products"), out)
    refused = spark.read.parquet(f"{out}/invoice_lines_refused").collect()
    assert len(refused) == 1 and "bad" in refused[0]["file"]
    quarantine = spark.read.parquet(f"{out}/invoice_lines_quarantine")
    distinct_in = read_table(spark, small_dir, "invoice_lines").distinct().count()
    assert accepted.count() + quarantine.count() == distinct_in
    assert os.path.isdir(f"{out}/invoice_lines/sale_year=2021")


def _latest_sql_rows(root):
    return rows_of(duck(root).sql(customers_latest_sql()).fetchall())


def customers_latest_sql():
    return ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC)"
            " AS rn FROM invoice_lines) WHERE rn = 1")


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir):
    lines = read_table(spark, odd_dir, "invoice_lines")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    years = sorted(r[0] for r in lines.select(F.year("loaded_at")).distinct().collect())
    for order, name in ((years, "a"), (list(reversed(years)), "b")):
        for y in order:
            append_batch(lines.filter(F.year("loaded_at") == y), f"{scratch}/{name}")
    compact(spark, f"{scratch}/b", lines.schema)
    append_batch(lines.filter(F.year("loaded_at") == years[0]), f"{scratch}/b")
    a = rows_of(read_latest(spark, f"{scratch}/a", lines.schema).collect())
    b = rows_of(read_latest(spark, f"{scratch}/b", lines.schema).collect())
    assert a == b == _latest_sql_rows(odd_dir)


def _land(df, path, parts):
    ordered = df.orderBy("loaded_at").collect()
    size = math.ceil(len(ordered) / parts)
    spark = df.sparkSession
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).repartition(1).write.mode("append").parquet(path)


def test_stream_restart_equals_one_run(spark, odd_dir):
    lines = read_table(spark, odd_dir, "invoice_lines")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = lines.orderBy("loaded_at").collect()
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half], schema_of("invoice_lines"))
    rest = spark.createDataFrame(rows[half:], schema_of("invoice_lines"))
    _land(first, f"{base}/landing", 2)
    stream_latest_lines(spark, f"{base}/landing", f"{base}/sink", f"{base}/ckpt", max_files=1)
    _land(rest, f"{base}/landing", 2)
    got = stream_latest_lines(spark, f"{base}/landing", f"{base}/sink", f"{base}/ckpt", max_files=1)
    assert rows_of(got.collect()) == _latest_sql_rows(odd_dir)
    daily = stream_daily_sales(spark, f"{base}/landing", f"{base}/lines", f"{base}/daily", f"{base}/ck2", 1)
    expect = daily_sales(read_latest(spark, f"{base}/sink", schema_of("invoice_lines")))
    assert rows_of(daily.collect()) == rows_of(expect.select(*daily.columns).collect())


def test_stock_stream_counts_each_move_once(spark, odd_dir):
    moves = read_table(spark, odd_dir, "stock_moves")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(moves, f"{base}/landing", 3)
    _land(moves.limit(50), f"{base}/landing", 1)
    got = stream_stock_balance(spark, f"{base}/landing", f"{base}/balance", f"{base}/ckpt", max_files=1)
    want = duck(odd_dir).sql(
        "WITH um AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY loaded_at) rn "
        "FROM stock_moves) WHERE rn = 1) SELECT upper(trim(sku)), location_id, sum(qty_in), sum(qty_out), "
        "sum(qty_in) - sum(qty_out), max(moved_at) FROM um GROUP BY ALL").fetchall()
    assert rows_of(got.collect()) == rows_of(want)
