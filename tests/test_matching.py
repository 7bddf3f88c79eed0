"""Jobs that pair rows up, against a plain search through all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.dedup import current_lines
from starforge.plans import similar
from starforge.plans.crews import route_crews
from starforge.plans.dimensions import sellers_of, vehicles_of
from starforge.plans.layers import fifo_layers
from starforge.plans.settlement import accept_in_order, payable_invoices, settle_invoices
from starforge.plans.similar import close_names
from starforge.sources.tables import Tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_close_name_is_missed(spark):
    rng = random.Random(9)
    names = ["shop " * rng.randint(0, 2) + "".join(rng.choices("abc ", k=rng.randint(1, 14))) for _ in range(150)]
    # Made-up names that differ from others by as many edits as still count, and by one more.
    for name in names[:60]:
        letters = list(name)
        for _ in range(len(name) // 5 + rng.randint(0, 1)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "ab"])
        names.append("".join(letters))
    rows = [(k, f"P{k % 2}", n) for k, n in enumerate(names)] + [(900, None, "shop"), (901, None, "shop"), (902, "P1", ""), (903, "P1", "")]
    found = close_names(spark.createDataFrame(rows, "id long, area string, name string")).collect()
    want = {(a, b, d) for a, p, x in rows for b, q, y in rows if a < b and p and p == q and x and y
            and (d := distance(x, y)) * 5 <= max(len(x), len(y))}
    assert len(want) > 20
    assert sorted((r.id_a, r.id_b, r.edits) for r in found) == sorted(want)


def test_close_names_meet_across_slices(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up names, some of them equal.
    rows = [(k, "P1", "shop " + "".join(rng.choices("abc", k=rng.randint(3, 7)))) for k in range(120)]
    monkeypatch.setattr(similar, "SLICE", 20)
    found = close_names(spark.createDataFrame(rows, "id long, area string, name string")).collect()
    want = [(a, b, d) for a, _, x in rows for b, _, y in rows if a < b and (d := distance(x, y)) * 5 <= max(len(x), len(y))]
    assert sorted((r.id_a, r.id_b, r.edits) for r in found) == want


def test_few_names_of_one_kind_are_compared_in_full():
    rng = random.Random(6)
    parts = [a + b for a in "bcdfglmnprstvz" for b in "aeiou"]
    # Made-up names that share their first word and many short pieces.
    names = ["bar " + "".join(rng.choices(parts, k=3)) + " " + "".join(rng.choices(parts, k=3)) for _ in range(2000)]
    rows = np.arange(len(names))
    assert sum(len(a) for a, _ in similar._similar(names, rows, rows)) < 0.01 * len(names) ** 2 / 2


def test_pairs_are_accepted_in_order(spark):
    rng = random.Random(4)
    pairs = list({(rng.randint(0, 3), rng.randint(0, 30), rng.randint(0, 30)) for _ in range(300)})
    # A chain in which every pair waits for the one before it.
    pairs += [(k, 100 + k // 2, 100 + (k + 1) // 2) for k in range(12)]
    got = accept_in_order(spark.createDataFrame(pairs, "days int, a int, b int"), ["days", "a", "b"], "a", "b").collect()
    left, right, want = set(), set(), set()
    for days, a, b in sorted(pairs):
        if a not in left and b not in right:
            left.add(a), right.add(b), want.add((days, a, b))
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_every_payment_is_applied_once_or_left_over(spark, odd_dir):
    t = Tables(spark, odd_dir)
    invoices = payable_invoices(t).checkpoint()
    found = settle_invoices(invoices, t.payments)
    known = {r.invoice_no: r for r in invoices.collect()}
    payments = {r.payment_id: r for r in t.payments.dropDuplicates(["payment_id"]).collect()}
    named = defaultdict(list)
    for p in payments.values():
        named[p.invoice_no if p.invoice_no in known else None].append(p)
    due = {n: r.payable - sum(p.amount for p in named[n]) for n, r in known.items()}
    days = lambda p, n: (p.paid_at.date() - known[n].invoice_date).days
    pairs = sorted((days(p, n), p.payment_id, n) for p in named[None] for n, b in due.items()
                   if b > 0 and 0 <= p.amount - b < 1 and 0 <= days(p, n) <= 120)
    matched, used = {}, set()
    for _, p, n in pairs:
        if p not in used and n not in matched:
            used.add(p)
            matched[n] = payments[p]
    assert matched
    rows = found.invoices.collect()
    assert len(rows) == len(known)
    for r in rows:
        own = named[r.invoice_no] + ([matched[r.invoice_no]] if r.invoice_no in matched else [])
        balance = r.payable - sum(p.amount for p in own)
        status = ("partial" if own else "open") if balance > 0 else "settled" if balance > -1 else "credit"
        assert (r.balance, r.status, r.last_paid) == (balance, status, max((p.paid_at.date() for p in own), default=None))
    applied = Counter(r.payment_id for r in found.applications.collect()) + Counter(r.payment_id for r in found.unapplied.collect())
    assert applied == Counter(list(payments))


def test_stock_leaves_in_the_order_it_came(spark, small_dir):
    day = lambda d: dt.datetime(2025, 1, d)
    five, six = Decimal("5.00"), Decimal("6.00")
    # Ten in at 5 and ten at 6, twelve out; elsewhere more leaves than came in, partly before it came.
    rows = [(1, day(1), "A", "X", 10, 0, five), (2, day(2), "A", "X", 10, 0, six), (3, day(3), "A", "X", 0, 12, None),
            (4, day(1), "A", "Y", 0, 4, None), (5, day(2), "A", "Y", 3, 0, six), (6, day(3), "A", "Y", 0, 2, None),
            (7, day(1), "B", None, 5, 0, five)]
    moves = spark.createDataFrame(rows, "move_id long, moved_at timestamp_ntz, sku string, location_id string, qty_in int, "
                                        "qty_out int, unit_cost decimal(12,2)")
    found = fifo_layers(moves, Tables(spark, small_dir).products).collect()
    got = sorted(((r.in_move_id, r.out_move_id, r.units, r.cost) for r in found), key=repr)
    assert got == sorted([(1, 3, 10, Decimal("50.00")), (2, 3, 2, Decimal("12.00")), (2, None, 8, Decimal("48.00")),
                          (5, 4, 3, Decimal("18.00")), (None, 4, 1, None), (None, 6, 2, None),
                          (7, None, 5, Decimal("25.00"))], key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_routes_choose_their_crews_in_turn(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    vehicles, sellers = vehicles_of(t), sellers_of(t)
    got = {r.route_code: tuple(r)[1:] for r in route_crews(t.route_plan, vehicles, sellers, t.invoice_lines).collect()}
    again = route_crews(t.route_plan.orderBy(F.rand(3)), vehicles, sellers, t.invoice_lines).collect()
    assert got == {r.route_code: tuple(r)[1:] for r in again}
    cars = sorted((r for r in vehicles.collect() if r.status == "Operativo"),
                  key=lambda r: (r.tonnes is None, -(r.tonnes or 0), r.vehicle_id))
    people = sorted(sellers.collect(), key=lambda r: r.seller_id)
    sold = Counter((r.route_code, r.seller_id) for r in current_lines(t.invoice_lines).collect())
    busy, used, crews = defaultdict(set), Counter(), 0
    for r in sorted(t.route_plan.collect(), key=lambda r: (r.capacity_units is None, -(r.capacity_units or 0), r.route_code)):
        days = {d for d in r.visit_days or [] if d and 1 <= d <= 7}
        car = seller = None
        if days and r.dc_id:
            car = next((v.vehicle_id for v in cars if v.dc_id == r.dc_id and used[v.vehicle_id] < 2 and not busy[v.vehicle_id] & days), None)
            free = [s.seller_id for s in people if s.dc_id == r.dc_id and not busy[s.seller_id] & days]
            seller = max(free, key=lambda s: sold[r.route_code, s], default=None)
            for x in filter(None, (car, seller)):
                busy[x] |= days
                used[x] += 1
        crews += seller is not None
        assert got[r.route_code] == (r.dc_id, car, seller, sold[r.route_code, seller] if seller else None), r
    assert crews
