"""Planning facts derived from sales and the route dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.keys import u
from starforge.functions.text import norm
from starforge.operators.dedup import current_lines, first_per_key
from starforge.plans.common import (AS_OF, CURRENT_LINES_CTE, CURRENT_YEAR, MONTH_FACTORS, PRODUCT_LOOKUP_CTE, channel_of,
                                    product_lookup, revenue)
from starforge.plans.dimensions import plants, run_build_routes
from starforge.plans.reports import SALES_PROJECTION_SQL, SCENARIOS, projection
from starforge.plans.stock import DAILY_MOVES_CTE, unique_moves
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

#: ISO weekdays on which a route of each frequency may be visited.
VISIT_DAYS = {
    "Diario": [[1, 2, 3, 4, 5, 6]],
    "Interdiario": [[1, 2, 5], [2, 4, 6], [1, 3, 5]],
    "Semanal": [[1], [2], [3], [4], [5]],
}


def channel_projection(lines: DataFrame, customers: DataFrame, rule_values: DataFrame,
                       base_year: int = CURRENT_YEAR) -> DataFrame:
    """Next year's monthly units and value per SKU, sales channel and province, by growth scenario.

    Sales are summed per customer first, so a customer with a large share of all lines brings
    only its distinct products to the join with the channels.
    """
    per_customer = (current_lines(lines).filter(F.year("sold_date") == base_year)
                    .groupBy("customer_id", norm("sku").alias("sku"), "province_id")
                    .agg(F.sum("quantity").alias("units"), F.sum(revenue()).alias("value")))
    base = (per_customer.join(channel_of(customers, rule_values), "customer_id", "left")
            .groupBy("sku", F.coalesce("channel", F.lit("UNMATCHED")).alias("channel"), "province_id")
            .agg((F.sum("units") / 12.0).alias("_units"),
                 (F.coalesce(F.sum("value").cast("double"), F.lit(0.0)) / 12.0).alias("_value")))
    factors = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(month).alias("month"), F.lit(f).alias("_f"),
                                 F.lit(1.0 + g).alias("_g"))
                        for name, g in SCENARIOS for month, f in enumerate(MONTH_FACTORS, 1)])
    return (base.select("*", F.inline(factors))
            .select("scenario", F.lit(base_year + 1).alias("year"), "month", "sku", "channel", "province_id",
                    (F.col("_units") * F.col("_f") * F.col("_g")).alias("units"),
                    (F.col("_value") * F.col("_f") * F.col("_g")).alias("value")))


def run_channel_projection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store next year's projection per SKU, channel and province as ``channel_projection``."""
    t = Tables(spark, root)
    return store(spark, channel_projection(t.invoice_lines, t.customers, t.rule_values), "channel_projection",
                 dataset_output(spark, root, out))


CHANNEL_PROJECTION_SQL = f"""
WITH {CURRENT_LINES_CTE},
cust AS (SELECT customer_id, list(channel ORDER BY updated_at DESC)[1] AS channel FROM customers GROUP BY customer_id),
ch AS (SELECT c.customer_id, min(trim(r.member)) AS channel
       FROM cust c JOIN rule_values r ON r.rule = 'channel' AND upper(trim(r.member)) = upper(trim(c.channel)) GROUP BY ALL),
b AS (SELECT upper(trim(l.sku)) AS sku, coalesce(ch.channel, 'UNMATCHED') AS channel, l.province_id, sum(l.quantity) / 12.0 AS bu,
             coalesce(CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price) AS DOUBLE), 0) / 12.0 AS bv
      FROM cur l LEFT JOIN ch USING (customer_id) WHERE year(l.sold_date) = 2025 GROUP BY ALL),
s AS (SELECT * FROM (VALUES ('pesimista', -0.05), ('base', 0.0), ('optimista', 0.05)) s(scenario, g)),
m AS (SELECT * FROM (VALUES (1, 0.95), (2, 0.90), (3, 1.00), (4, 1.05), (5, 1.00), (6, 1.15),
                            (7, 1.25), (8, 1.20), (9, 0.95), (10, 1.00), (11, 1.10), (12, 1.40)) m(month, f))
SELECT scenario, 2026 AS year, month, sku, channel, province_id,
       bu * f::DOUBLE * (1.0 + g::DOUBLE) AS units, bv * f::DOUBLE * (1.0 + g::DOUBLE) AS value
FROM b, s, m"""


def route_visit_days(routes: DataFrame) -> DataFrame:
    """Weekly visit days of each route: one of its frequency's patterns, drawn repeatably by route id."""
    days = None
    for frequency, patterns in VISIT_DAYS.items():
        choice = F.array(*[F.array(*map(F.lit, p)) for p in patterns])
        drawn = F.get(choice, F.floor(u("route_id", "visit days") * len(patterns)).cast("int"))
        days = (F if days is None else days).when(F.col("frequency") == frequency, drawn)
    return (routes.select("route_id", "dc_id", "frequency", days.alias("visit_days"))
            .withColumn("visits_per_week", F.size("visit_days")))


def run_route_visit_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the route dimension and store its visit days as ``route_visit_days``."""
    return store(spark, route_visit_days(run_build_routes(spark, root, out)), "route_visit_days",
                 dataset_output(spark, root, out))


def route_plan_match(lines: DataFrame, route_plan: DataFrame) -> DataFrame:
    """Planned visit days and capacity of each route beside its sales on each weekday.

    Sales are summed per route and day first, so that the busiest route brings one row per day.
    A route planned twice counts with its first plan.
    """
    plans = first_per_key(route_plan.where("route_code is not null"), ["route_code"],
                          [F.col(c).asc_nulls_last() for c in ("dc_id", "capacity_units", "visit_days")])
    days = (plans.select("route_code", F.explode(F.array_distinct("visit_days")).alias("weekday"))
            .where("weekday between 1 and 7").withColumn("planned", F.lit(True)))
    per_day = (current_lines(lines).where("route_code is not null and sold_date is not null")
               .groupBy("route_code", "sold_date").agg(F.sum("quantity").alias("units")))
    sold = (per_day.groupBy("route_code", (F.weekday("sold_date") + 1).alias("weekday"))
            .agg(F.count("*").alias("sales_days"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    rows = (days.join(sold, ["route_code", "weekday"], "full")
            .join(plans.select("route_code", "dc_id", "capacity_units", F.lit(True).alias("known")), "route_code", "left")
            .withColumns({"planned": F.coalesce("planned", F.lit(False)), "units_per_day": F.col("units") / F.col("sales_days")})
            .withColumn("load", F.when(F.col("capacity_units") != 0, F.col("units_per_day") / F.col("capacity_units"))))
    finding = (F.when(F.col("known").isNull(), "no plan").when(~F.col("planned"), "unplanned day")
               .when(F.col("sales_days").isNull(), "no sales").when(F.col("load") > 1, "over capacity").otherwise("ok"))
    return rows.select("route_code", "weekday", "dc_id", "planned", "capacity_units",
                       F.coalesce("sales_days", F.lit(0)).cast("bigint").alias("sales_days"),
                       F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "units_per_day", "load",
                       finding.alias("finding"))


def run_route_plan_match(spark: SparkSession, root: str) -> DataFrame:
    """Planned visit days and capacity of each route beside its sales on each weekday."""
    t = Tables(spark, root)
    return route_plan_match(t.invoice_lines, t.route_plan)


ROUTE_PLAN_SQL = f"""
WITH {CURRENT_LINES_CTE},
p AS (SELECT * FROM route_plan WHERE route_code IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY route_code ORDER BY dc_id NULLS LAST, capacity_units NULLS LAST, visit_days NULLS LAST) = 1),
d AS (SELECT DISTINCT route_code, weekday FROM (SELECT route_code, unnest(visit_days) AS weekday FROM p)
      WHERE weekday BETWEEN 1 AND 7),
s AS (SELECT route_code, CAST(isodow(sold_date) AS INTEGER) AS weekday, count(DISTINCT sold_date) AS sales_days,
             coalesce(sum(quantity), 0) AS units
      FROM cur WHERE route_code IS NOT NULL AND sold_date IS NOT NULL GROUP BY ALL),
k AS (SELECT route_code, weekday FROM d UNION SELECT route_code, weekday FROM s),
x AS (SELECT k.route_code, k.weekday, p.dc_id, d.weekday IS NOT NULL AS planned, p.capacity_units, s.sales_days, s.units,
             s.units / s.sales_days AS upd, s.units / s.sales_days / nullif(p.capacity_units, 0) AS load,
             p.route_code IS NOT NULL AS known
      FROM k LEFT JOIN d USING (route_code, weekday) LEFT JOIN s USING (route_code, weekday) LEFT JOIN p USING (route_code))
SELECT route_code, weekday, dc_id, planned, capacity_units, coalesce(sales_days, 0) AS sales_days,
       CAST(coalesce(units, 0) AS BIGINT) AS units, upd AS units_per_day, load,
       CASE WHEN NOT known THEN 'no plan' WHEN NOT planned THEN 'unplanned day' WHEN sales_days IS NULL THEN 'no sales'
            WHEN load > 1 THEN 'over capacity' ELSE 'ok' END AS finding
FROM x"""


def production_plan(lines: DataFrame, moves: DataFrame, products: DataFrame, depots: DataFrame,
                    as_of: str = AS_OF) -> DataFrame:
    """Next year's monthly production per plant and SKU of the catalogue: projected demand that the
    stock on hand doesn't cover, shared among the plants by their capacity, and its cost."""
    catalogue = product_lookup(products).select(F.col("sku_n").alias("sku"), "unit_cost")
    demand = (projection(lines).where("scenario = 'base'").groupBy("sku", "year", "month")
              .agg(F.sum("units").alias("demand")))
    stock = (unique_moves(moves).where(F.to_date("moved_at") <= F.lit(as_of).cast("date"))
             .groupBy("sku").agg(F.greatest(F.sum(F.col("qty_in") - F.col("qty_out")), F.lit(0)).alias("stock")))
    months = Window.partitionBy("sku").orderBy("month")
    up_to = F.greatest(F.sum("demand").over(months) - F.coalesce("stock", F.lit(0)), F.lit(0.0))
    needs = (demand.join(catalogue, "sku").join(stock, "sku", "left").withColumn("up_to", up_to)
             .withColumn("need", F.col("up_to") - F.coalesce(F.lag("up_to").over(months), F.lit(0.0))))
    # All plants in one row: a site list is short.
    sites = plants(depots).groupBy("site_id").agg(F.coalesce(F.max("capacity_lts_day"), F.lit(0)).alias("capacity"))
    sites = sites.agg(F.sort_array(F.collect_list(F.struct("site_id", "capacity"))).alias("plants"),
                      F.sum("capacity").alias("all_capacity")).withColumn("year", F.lit(CURRENT_YEAR + 1))
    share = F.when(F.col("all_capacity") == 0, 1 / F.size("plants")).otherwise(F.col("capacity") / F.col("all_capacity"))
    units = F.col("need") * share
    return (needs.join(sites, "year").select("*", F.inline("plants"))
            .select(F.col("site_id").alias("plant_id"), "sku", "year", "month", units.alias("planned_units"),
                    (units * F.col("unit_cost").cast("double")).alias("est_cost")))


def run_production_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store next year's monthly production per plant and SKU as ``production_plan``."""
    t = Tables(spark, root)
    return store(spark, production_plan(t.invoice_lines, t.stock_moves, t.products, t.depots), "production_plan",
                 dataset_output(spark, root, out))


PRODUCTION_PLAN_SQL = f"""
WITH {DAILY_MOVES_CTE}, {PRODUCT_LOOKUP_CTE}, pr AS ({SALES_PROJECTION_SQL}),
d AS (SELECT sku, month, sum(units) AS demand FROM pr WHERE scenario = 'base' GROUP BY ALL),
s AS (SELECT sku, greatest(sum(qty_in - qty_out), 0) AS stock FROM dm WHERE move_date <= DATE '2025-12-31' GROUP BY ALL),
u AS (SELECT d.sku, d.month, p.unit_cost,
             greatest(sum(d.demand) OVER (PARTITION BY d.sku ORDER BY d.month) - coalesce(s.stock, 0), 0) AS up_to
      FROM d JOIN prod p ON d.sku = p.sku_n LEFT JOIN s ON s.sku = d.sku),
n AS (SELECT *, up_to - coalesce(lag(up_to) OVER (PARTITION BY sku ORDER BY month), 0) AS need FROM u),
f AS (SELECT site_id, coalesce(max(capacity_lts_day), 0) AS c FROM depots WHERE lower(trim(site_type)) = 'planta' GROUP BY 1),
g AS (SELECT site_id, CASE WHEN sum(c) OVER () = 0 THEN 1.0 / count(*) OVER () ELSE c / sum(c) OVER () END AS share FROM f)
SELECT site_id AS plant_id, sku, 2026 AS year, month, need * share AS planned_units,
       need * share * CAST(unit_cost AS DOUBLE) AS est_cost
FROM n, g"""
