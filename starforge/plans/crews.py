"""Vehicles and sellers for the planned routes, so that nobody serves two routes on one day."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.dedup import current_lines
from starforge.plans.dimensions import materialize, sellers_of, vehicles_of
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

ROUTES_PER_VEHICLE = 2
_CREWS = "route_code string, dc_id string, vehicle_id string, seller_id string, seller_lines long"


def _choose(routes: pd.DataFrame) -> pd.DataFrame:
    """Let the routes of one centre choose in turn."""
    busy: dict[str, set[int]] = {}
    used: dict[str, int] = {}
    found = []
    for route in routes.sort_values("turn").itertuples():
        days = set(route.days)
        vehicle = next((v for v in route.vehicles if used.get(v, 0) < ROUTES_PER_VEHICLE and not busy.get(v, set()) & days), None)
        seller = next((s for s in route.sellers if not busy.get(s["id"], set()) & days), None)
        for taken in (vehicle, seller and seller["id"]):
            if taken is not None:
                busy[taken] = busy.get(taken, set()) | days
                used[taken] = used.get(taken, 0) + 1
        found.append((route.route_code, route.dc_id, vehicle, seller and seller["id"], seller and seller["lines"]))
    return pd.DataFrame(found, columns=["route_code", "dc_id", "vehicle_id", "seller_id", "seller_lines"]).astype(
        {"seller_lines": "Int64"})


def route_crews(plan: DataFrame, vehicles: DataFrame, sellers: DataFrame, lines: DataFrame) -> DataFrame:
    """A vehicle and a seller of its own centre for every planned route, for all its days.

    The routes of a centre choose in turn, those with most capacity first. Each takes the free working
    vehicle that carries most, which may serve two routes on different days, and the free seller who has
    sold most lines on the route. Centres choose at the same time. A route that is the n-th to choose finds
    at most n - 1 vehicles or sellers taken, so it needs no more candidates than its centre has routes:
    these are ranked by Spark, and only the short lists reach the choice, however large the staff is.
    """
    days = F.filter(F.array_distinct(F.coalesce("visit_days", F.array().cast("array<int>"))), lambda d: d.between(1, 7))
    routes = plan.select("route_code", "dc_id", "capacity_units", days.alias("days"))
    can_go = (F.size("days") > 0) & F.col("dc_id").isNotNull()
    turn = Window.partitionBy("dc_id").orderBy(F.desc_nulls_last("capacity_units"), "route_code")
    choosing = materialize(routes.where(can_go).withColumn("turn", F.row_number().over(turn)))
    wanted = choosing.groupBy("dc_id").agg(F.count("*").alias("routes"))

    def shortlist(rows: DataFrame, by: list[str], order: list[Column], member: Column, name: str) -> DataFrame:
        """The first members of each group, as many as its centre has routes."""
        place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return (rows.join(wanted, "dc_id").withColumn("place", place).where("place <= routes")
                .groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("place", member.alias("member"))))["member"].alias(name)))

    working = vehicles.where("status = 'Operativo'").select("dc_id", "vehicle_id", "tonnes")
    cars = shortlist(working, ["dc_id"], [F.desc_nulls_last("tonnes"), F.asc("vehicle_id")], F.col("vehicle_id"), "vehicles")
    people = sellers.select("dc_id", "seller_id")
    sold = (current_lines(lines).where("route_code is not null and seller_id is not null")
            .groupBy("route_code", "seller_id").agg(F.count("*").alias("lines")))
    seller = F.struct(F.col("seller_id").alias("id"), "lines")
    own = (sold.join(people, "seller_id").join(choosing.select("route_code", "dc_id"), ["route_code", "dc_id"]))
    own = shortlist(own, ["dc_id", "route_code"], [F.desc("lines"), F.asc("seller_id")], seller, "own")
    others = shortlist(people.withColumn("lines", F.lit(0).cast("long")), ["dc_id"], [F.asc("seller_id")], seller, "others")
    # Sellers without lines on the route come behind those who have some, and are enough for all routes even
    # if some of them stand in both lists.
    nobody = F.array().cast("array<struct<id:string,lines:bigint>>")
    own_list, other_list = F.coalesce("own", nobody), F.coalesce("others", nobody)
    ready = (choosing.join(cars, "dc_id", "left").join(others, "dc_id", "left").join(own, ["dc_id", "route_code"], "left")
             .select("route_code", "dc_id", "turn", "days", F.coalesce("vehicles", F.array().cast("array<string>")).alias("vehicles"),
                     F.concat(own_list, F.filter(other_list, lambda s: ~F.array_contains(own_list["id"], s["id"]))).alias("sellers")))
    chosen = ready.groupBy("dc_id").applyInPandas(_choose, _CREWS)
    none = [F.lit(None).cast(t).alias(c) for c, t in (("vehicle_id", "string"), ("seller_id", "string"), ("seller_lines", "long"))]
    return chosen.unionByName(routes.where(~can_go).select("route_code", "dc_id", *none))


def run_route_crew_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a crew for every planned route as ``route_crews``, and the routes that lack a vehicle or a
    seller as ``routes_without_crew``."""
    t, target = Tables(spark, root), dataset_output(spark, root, out)
    crews = store(spark, route_crews(t.route_plan, vehicles_of(t), sellers_of(t), t.invoice_lines), "route_crews", target)
    store(spark, crews.where("vehicle_id is null or seller_id is null"), "routes_without_crew", target)
    return crews
