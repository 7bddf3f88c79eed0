"""Inventory from the stock movement ledger: daily balances, cover, stock-outs and the
reconciliation of sale movements with sales lines.

Re-sent movements share a ``move_id`` and count once. Balances are running sums per
(SKU, location) over days with movements, so a window holds one row per day and pair,
never one per movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.money import money
from starforge.functions.text import norm
from starforge.operators.dedup import current_lines
from starforge.operators.ranking import running_totals
from starforge.plans.common import AS_OF, CURRENT_LINES_CTE, PRODUCT_LOOKUP_CTE, product_lookup
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables


def unique_moves(moves: DataFrame) -> DataFrame:
    """One row per ``move_id`` (re-sent copies dropped), SKU normalised."""
    return moves.dropDuplicates(["move_id"]).withColumn("sku", norm("sku"))


def daily_moves(moves: DataFrame) -> DataFrame:
    """Units in and out per (SKU, location, day)."""
    return (unique_moves(moves)
            .groupBy("sku", "location_id", F.to_date("moved_at").alias("move_date"))
            .agg(F.sum("qty_in").cast("bigint").alias("qty_in"),
                 F.sum("qty_out").cast("bigint").alias("qty_out")))


def inventory_balance(moves: DataFrame, products: DataFrame) -> DataFrame:
    """Daily closing stock and its value at unit cost per SKU and location."""
    daily = daily_moves(moves)
    w = (Window.partitionBy("sku", "location_id").orderBy("move_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = daily.withColumn("closing", F.sum(F.col("qty_in") - F.col("qty_out")).over(w).cast("bigint"))
    cost = product_lookup(products).select(F.col("sku_n").alias("_sku"), F.col("unit_cost").alias("_cost"))
    j = daily.join(cost, daily["sku"] == cost["_sku"], "left")
    return j.select("sku", "location_id", "move_date", "qty_in", "qty_out", "closing",
                    money(F.col("closing").cast("decimal(20,0)") * F.col("_cost")).alias("value"))


def run_inventory_balance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the daily inventory fact."""
    t = Tables(spark, root)
    return store(spark, inventory_balance(t.stock_moves, t.products), "inventory_daily", dataset_output(spark, root, out))


DAILY_MOVES_CTE = """um AS (
  SELECT * EXCLUDE (rn, sku), upper(trim(sku)) AS sku FROM (
    SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY loaded_at) AS rn FROM stock_moves)
  WHERE rn = 1),
dm AS (SELECT sku, location_id, CAST(moved_at AS DATE) AS move_date,
              CAST(sum(qty_in) AS BIGINT) AS qty_in, CAST(sum(qty_out) AS BIGINT) AS qty_out
       FROM um GROUP BY ALL)"""

INVENTORY_BALANCE_SQL = f"""
WITH {DAILY_MOVES_CTE}, {PRODUCT_LOOKUP_CTE},
b AS (SELECT *, CAST(sum(qty_in - qty_out) OVER (PARTITION BY sku, location_id ORDER BY move_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing FROM dm)
SELECT b.sku, location_id, move_date, qty_in, qty_out, closing,
       CAST(round(CAST(closing AS DECIMAL(20,0)) * p.unit_cost, 2) AS DECIMAL(18,2)) AS value
FROM b LEFT JOIN prod p ON b.sku = p.sku_n"""


def stock_cover(moves: DataFrame, as_of: str = AS_OF, window_days: int = 90) -> DataFrame:
    """Days of cover at ``as_of``: stock on hand against the average daily outflow of the
    last ``window_days`` days (both ends included)."""
    # Copies of a movement are identical, so bounding the time before the dedup is safe and
    # lets the bound reach the Parquet scan as a pushed filter.
    next_day = F.to_timestamp_ntz(F.date_add(F.to_date(F.lit(as_of)), 1).cast("string"))
    d = daily_moves(moves.filter(F.col("moved_at") < next_day))
    start = F.date_sub(F.to_date(F.lit(as_of)), window_days - 1)
    agg = d.groupBy("sku", "location_id").agg(
        F.sum(F.col("qty_in") - F.col("qty_out")).cast("bigint").alias("on_hand"),
        F.coalesce(F.sum(F.when(F.col("move_date") >= start, F.col("qty_out"))), F.lit(0))
        .cast("bigint").alias("out_90d"))
    avg = F.col("out_90d") / F.lit(float(window_days))
    return (agg.withColumn("avg_daily_out", avg)
               .withColumn("cover_days", F.when(F.col("avg_daily_out") == 0, F.lit(None))
                           .otherwise(F.col("on_hand") / F.col("avg_daily_out"))))


def run_stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of cover at ``as_of``: stock on hand against the average daily outflow of the last
    ``window_days`` days (both ends included)."""
    return stock_cover(Tables(spark, root).stock_moves)


STOCK_COVER_SQL = f"""
WITH {DAILY_MOVES_CTE},
a AS (SELECT sku, location_id, CAST(sum(qty_in - qty_out) AS BIGINT) AS on_hand,
             CAST(coalesce(sum(qty_out) FILTER (WHERE move_date >= DATE '2025-10-03'), 0) AS BIGINT) AS out_90d
      FROM dm WHERE move_date <= DATE '2025-12-31' GROUP BY ALL)
SELECT *, out_90d / 90.0 AS avg_daily_out,
       CASE WHEN out_90d = 0 THEN NULL ELSE on_hand / (out_90d / 90.0) END AS cover_days FROM a"""


def stockout_days(moves: DataFrame, year: int = 2025, cut: float = 0.8) -> DataFrame:
    """Out-of-stock product-days per location in ``year`` and the locations making up the
    first ``cut`` of them.

    A pair's closing stock holds from one movement day to the next, so each movement day
    opens an interval; counting days per interval avoids expanding a row per calendar
    day and pair.
    """
    d = daily_moves(moves)
    w = Window.partitionBy("sku", "location_id").orderBy("move_date")
    lo, hi = F.to_date(F.lit(f"{year}-01-01")), F.to_date(F.lit(f"{year + 1}-01-01"))
    seg = (d.withColumn("closing", F.sum(F.col("qty_in") - F.col("qty_out")).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", F.coalesce(F.lead("move_date").over(w), hi)))
    start = F.greatest(F.col("move_date"), lo)
    end = F.least(F.col("_next"), hi)
    days = F.greatest(F.datediff(end, start), F.lit(0))
    per_loc = seg.groupBy("location_id").agg(
        F.sum(days).cast("bigint").alias("sku_days"),
        F.sum(F.when(F.col("closing") <= 0, days).otherwise(0)).cast("bigint").alias("out_days"))
    per_loc = per_loc.filter(F.col("sku_days") > 0)
    ranked = running_totals(per_loc, [F.col("out_days").desc(), F.col("location_id").asc()],
                            {"_run": F.col("out_days"), "rank": None}, totals=True)
    before = (F.col("_run") - F.col("out_days")).cast("double")
    return ranked.select("location_id", "sku_days", "out_days",
                         (F.col("out_days") / F.col("sku_days")).alias("out_share"), "rank",
                         (before < F.lit(cut) * F.col("_run_total")).alias("is_core"))


def run_stockout_days_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock product-days per location in ``year`` and the locations making up the first
    ``cut`` of them."""
    return stockout_days(Tables(spark, root).stock_moves)


STOCKOUT_DAYS_SQL = f"""
WITH {DAILY_MOVES_CTE},
s AS (SELECT *, sum(qty_in - qty_out) OVER (PARTITION BY sku, location_id ORDER BY move_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing,
             coalesce(lead(move_date) OVER (PARTITION BY sku, location_id ORDER BY move_date),
                      DATE '2026-01-01') AS nxt FROM dm),
g AS (SELECT *, greatest(least(nxt, DATE '2026-01-01') - greatest(move_date, DATE '2025-01-01'), 0) AS days FROM s),
l AS (SELECT location_id, CAST(sum(days) AS BIGINT) AS sku_days,
             CAST(sum(CASE WHEN closing <= 0 THEN days ELSE 0 END) AS BIGINT) AS out_days
      FROM g GROUP BY ALL HAVING sum(days) > 0),
r AS (SELECT *, row_number() OVER (ORDER BY out_days DESC, location_id) AS rank,
             sum(out_days) OVER (ORDER BY out_days DESC, location_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(out_days) OVER () AS total FROM l)
SELECT location_id, sku_days, out_days, out_days / sku_days AS out_share, rank,
       CAST(run - out_days AS DOUBLE) < 0.8 * total AS is_core FROM r"""


def reconcile_sales(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale movements per referenced line against the current line's quantity."""
    sales = unique_moves(moves).filter((F.col("reason") == "sale") & F.col("ref_line_id").isNotNull())
    moved = sales.groupBy("ref_line_id").agg(
        F.sum(F.col("qty_out") - F.col("qty_in")).cast("bigint").alias("moved_units"))
    cur = current_lines(lines).select(F.col("line_id").alias("_lid"),
                                      F.col("quantity").alias("line_units"))
    j = moved.join(cur, moved["ref_line_id"] == cur["_lid"], "left")
    status = (F.when(F.col("line_units").isNull(), "missing_line")
               .when(F.col("line_units") == F.col("moved_units"), "match").otherwise("mismatch"))
    return j.select("ref_line_id", "moved_units", "line_units", status.alias("status"))


def run_stock_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sale movements per referenced line against the current line's quantity."""
    t = Tables(spark, root)
    return reconcile_sales(t.stock_moves, t.invoice_lines)


RECONCILIATION_SQL = f"""
WITH {DAILY_MOVES_CTE}, {CURRENT_LINES_CTE},
m AS (SELECT ref_line_id, CAST(sum(qty_out - qty_in) AS BIGINT) AS moved_units FROM um
      WHERE reason = 'sale' AND ref_line_id IS NOT NULL GROUP BY ALL)
SELECT m.ref_line_id, moved_units, c.quantity AS line_units,
       CASE WHEN c.quantity IS NULL THEN 'missing_line' WHEN c.quantity = moved_units THEN 'match'
            ELSE 'mismatch' END AS status
FROM m LEFT JOIN cur c ON m.ref_line_id = c.line_id"""


def stockouts_by_route(lines: DataFrame, moves: DataFrame, cut: float = 0.8) -> DataFrame:
    """Sales lines per route that met an empty shelf at their centre, and the routes that make up the
    first ``cut`` of them.

    Lines are counted per SKU, centre, day and route, and take their place among the movement days
    of the SKU and centre, so a running sum finds the stock of each day without a range join.
    """
    sold = (current_lines(lines).where("route_code is not null and quantity > 0")
            .groupBy(norm("sku").alias("sku"), F.col("dc_id").alias("location_id"), F.col("sold_date").alias("day"), "route_code")
            .agg(F.count("*").alias("lines")))
    moved = (daily_moves(moves).where("sku is not null and location_id is not null and move_date is not null")
             .select("sku", "location_id", F.col("move_date").alias("day"), (F.col("qty_in") - F.col("qty_out")).alias("change")))
    # Ordered by day alone, the sum takes in all rows of the day itself.
    so_far = Window.partitionBy("sku", "location_id").orderBy("day")
    closing = sold.unionByName(moved, allowMissingColumns=True).withColumn("closing", F.sum("change").over(so_far))
    routes = (closing.where("route_code is not null").groupBy("route_code")
              .agg(F.sum("lines").alias("lines"), F.sum(F.when(F.col("closing") <= 0, F.col("lines")).otherwise(0)).alias("out_lines")))
    ranked = running_totals(routes, [F.col("out_lines").desc(), F.col("route_code").asc()],
                            {"_run": F.col("out_lines"), "rank": None}, totals=True)
    before = (F.col("_run") - F.col("out_lines")).cast("double")
    return ranked.select("route_code", "lines", "out_lines", (F.col("out_lines") / F.col("lines")).alias("out_share"), "rank",
                         (before < F.lit(cut) * F.col("_run_total")).alias("is_core"),
                         (F.col("rank") / F.col("rank_total")).alias("route_share"))


def run_stockouts_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines per route that met an empty shelf at their centre."""
    t = Tables(spark, root)
    return stockouts_by_route(t.invoice_lines, t.stock_moves)


STOCKOUTS_BY_ROUTE_SQL = f"""
WITH {DAILY_MOVES_CTE}, {CURRENT_LINES_CTE},
s AS (SELECT sku, location_id, move_date, sum(qty_in - qty_out) OVER (PARTITION BY sku, location_id ORDER BY move_date) AS closing
      FROM dm),
l AS (SELECT route_code, upper(trim(sku)) AS sku, dc_id, sold_date FROM cur WHERE route_code IS NOT NULL AND quantity > 0),
r AS (SELECT l.route_code, count(*) AS lines, count(*) FILTER (WHERE s.closing <= 0) AS out_lines
      FROM l ASOF LEFT JOIN s ON l.sku = s.sku AND l.dc_id = s.location_id AND l.sold_date >= s.move_date GROUP BY ALL)
SELECT *, out_lines / lines AS out_share, row_number() OVER w AS rank,
       sum(out_lines) OVER w - out_lines < 0.8 * sum(out_lines) OVER () AS is_core,
       row_number() OVER w / count(*) OVER () AS route_share
FROM r WINDOW w AS (ORDER BY out_lines DESC, route_code)"""
