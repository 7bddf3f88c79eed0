"""Stock valued first in, first out: which incoming layer each outgoing unit came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import norm
from starforge.operators.ranking import running_totals
from starforge.plans.common import PRODUCT_LOOKUP_CTE, product_lookup
from starforge.plans.dimensions import materialize
from starforge.session import dataset_output
from starforge.sources.ingest import INGEST_STOCK_MOVES_SQL, validate_stock_moves
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

STOCK = ["sku", "location_id"]


def _of_one_stock(a: str, b: str) -> Column:
    return F.col(f"{a}.sku").eqNullSafe(F.col(f"{b}.sku")) & F.col(f"{a}.location_id").eqNullSafe(F.col(f"{b}.location_id"))


def fifo_layers(moves: DataFrame, products: DataFrame) -> DataFrame:
    """Units and cost per incoming layer and outgoing move of one SKU and location.

    Running totals give every layer and every outgoing move a stretch of units, first to last. The ends of
    all stretches cut these units into pieces that have one layer and one outgoing move each. How many
    ends lie before a piece tells which ones, so that stretches are matched by number and not by
    comparing them. Both runs go over ranges of all rows in order: a SKU with a third of all moves is
    worked on by many tasks.

    Units that leave beyond all that came in have no layer and no cost. ``moves`` has one row per move.
    """
    order = [*[F.col(c).asc_nulls_first() for c in STOCK], F.col("moved_at").asc_nulls_first(), F.col("move_id").asc_nulls_first()]
    total = materialize(running_totals(moves.select(*STOCK, "moved_at", "move_id", "qty_in", "qty_out", "unit_cost"), order, {
        "all_in": F.col("qty_in").cast("long"), "all_out": F.col("qty_out").cast("long"),
        "layer": (F.col("qty_in") > 0).cast("long"), "leaving": (F.col("qty_out") > 0).cast("long")}))
    stocks = total.groupBy(*STOCK).agg(
        F.min(F.col("all_in") - F.col("qty_in")).alias("in_before"), F.min(F.col("all_out") - F.col("qty_out")).alias("out_before"),
        F.sum("qty_in").alias("total_in"), F.sum("qty_out").alias("total_out"))
    placed = materialize(total.alias("m").join(stocks.alias("s"), _of_one_stock("m", "s")).select("m.*", "in_before", "out_before"))
    stretch = lambda number, end, quantity: [F.col(number).alias("number"), *STOCK, "move_id", "unit_cost", end.alias("end"),
                                             (end - F.col(quantity)).alias("start")]
    layers = placed.where("qty_in > 0").select(*stretch("layer", F.col("all_in") - F.col("in_before"), "qty_in"))
    leaving = placed.where("qty_out > 0").select(*stretch("leaving", F.col("all_out") - F.col("out_before"), "qty_out"))

    ends = (layers.select(*STOCK, "end", F.lit(1).alias("of_layer"), F.lit(0).alias("of_leaving"))
            .unionByName(leaving.select(*STOCK, "end", F.lit(0).alias("of_layer"), F.lit(1).alias("of_leaving")))
            .groupBy(*STOCK, "end").agg(*[F.sum(c).cast("long").alias(c) for c in ("of_layer", "of_leaving")]))
    pieces = running_totals(ends, [*[F.col(c).asc_nulls_first() for c in STOCK], F.col("end").asc()],
                            {"layers": F.col("of_layer"), "leavings": F.col("of_leaving")})
    pieces = pieces.select(*STOCK, "end", (F.col("layers") - F.col("of_layer") + 1).alias("layer"),
                           (F.col("leavings") - F.col("of_leaving") + 1).alias("leaving"))
    cost = product_lookup(products).select(F.col("sku_n"), F.col("unit_cost").alias("list_cost"))
    # The numbers run on from stock to stock, so a number beyond the last one belongs to another stock.
    found = (pieces.alias("p").join(stocks.alias("s"), _of_one_stock("p", "s"))
             .join(layers.alias("i"), (F.col("p.layer") == F.col("i.number")) & _of_one_stock("p", "i"), "left")
             .join(leaving.alias("o"), (F.col("p.leaving") == F.col("o.number")) & _of_one_stock("p", "o"), "left")
             .join(cost, F.col("p.sku") == F.col("sku_n"), "left"))
    start = F.greatest(F.coalesce("i.start", "total_in"), F.coalesce("o.start", "total_out"))
    units = (F.col("p.end") - start).cast("long")
    unit_cost = F.when(F.col("i.move_id").isNotNull(), F.coalesce("i.unit_cost", "list_cost")).cast("decimal(18,2)")
    return found.select("p.sku", "p.location_id", F.col("i.move_id").alias("in_move_id"), F.col("o.move_id").alias("out_move_id"),
                        units.alias("units"), unit_cost.alias("unit_cost"),
                        (units.cast("decimal(18,0)") * unit_cost).cast("decimal(18,2)").alias("cost"))


def run_stock_fifo_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the layers behind all outgoing stock and those still there as ``stock_layers``."""
    t = Tables(spark, root)
    accepted = validate_stock_moves(t.stock_moves, t.products).where("reject_reason is null").withColumn("sku", norm("sku"))
    return store(spark, fifo_layers(accepted, t.products), "stock_layers", dataset_output(spark, root, out))


FIFO_LAYERS_SQL = f"""
WITH m AS ({INGEST_STOCK_MOVES_SQL.strip()}), {PRODUCT_LOOKUP_CTE},
i AS (SELECT *, sum(qty_in) OVER (PARTITION BY sku, location_id ORDER BY moved_at, move_id) AS e FROM m WHERE qty_in > 0),
o AS (SELECT *, sum(qty_out) OVER (PARTITION BY sku, location_id ORDER BY moved_at, move_id) AS e FROM m WHERE qty_out > 0),
shared AS (
  SELECT i.sku, i.location_id, i.move_id AS in_move_id, o.move_id AS out_move_id,
         least(i.e, o.e) - greatest(i.e - i.qty_in, o.e - o.qty_out) AS units
  FROM i JOIN o ON i.sku = o.sku AND i.location_id IS NOT DISTINCT FROM o.location_id
    AND i.e - i.qty_in < o.e AND o.e - o.qty_out < i.e),
pieces AS (
  SELECT * FROM shared
  UNION ALL
  SELECT sku, location_id, move_id, NULL, qty_in - coalesce(used, 0)
  FROM i LEFT JOIN (SELECT in_move_id, sum(units) AS used FROM shared GROUP BY ALL) ON in_move_id = move_id
  WHERE qty_in > coalesce(used, 0)
  UNION ALL
  SELECT sku, location_id, NULL, move_id, qty_out - coalesce(used, 0)
  FROM o LEFT JOIN (SELECT out_move_id, sum(units) AS used FROM shared GROUP BY ALL) ON out_move_id = move_id
  WHERE qty_out > coalesce(used, 0))
SELECT p.sku, p.location_id, in_move_id, out_move_id, CAST(units AS BIGINT) AS units,
       CAST(CASE WHEN in_move_id IS NOT NULL THEN coalesce(i.unit_cost, c.unit_cost) END AS DECIMAL(18,2)) AS unit_cost,
       CAST(units * CASE WHEN in_move_id IS NOT NULL THEN coalesce(i.unit_cost, c.unit_cost) END AS DECIMAL(18,2)) AS cost
FROM pieces p LEFT JOIN i ON i.move_id = in_move_id LEFT JOIN prod c ON c.sku_n = p.sku"""
