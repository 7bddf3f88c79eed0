"""Drift between monthly loads of sales lines, told from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import dataset_output
from starforge.sources.sinks import stored_or_empty
from starforge.sources.tables import Tables

NUMBERS = ("quantity", "unit_price", "discount_pct", "delivery_lat", "delivery_lon")
CODES = ("sku", "dc_id", "province_id", "promo_id", "payment_type", "payment_method", "invoice_status", "sale_type")
#: Size of the rank sketches (about 0.3% error), and how many ranks of each are compared.
RANKS, POINTS = 1200, 500
#: Binary logarithm of the slots for distinct counts (under 1% error).
DISTINCT = 14
SUMMARY = ("load_month date, column_name string, rows long, filled long, distinct binary, spread binary, "
           "counts array<struct<value: string, n: bigint>>")


def summarize_loads(lines: DataFrame) -> DataFrame:
    """One small row per month of arrival and column, from which later loads can be judged.

    It has sketches of the distinct values and, for numbers, of their ranks; codes, of which there are few,
    are counted. Sketches are filled within each task before anything travels.
    """
    month = F.trunc("loaded_at", "month").alias("load_month")
    sketched = lines.groupBy(month).agg(F.count("*").alias("rows"), *[x for c in lines.columns for x in (
        F.count(c).alias(f"{c}_n"), F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT).alias(f"{c}_d"),
        *([F.kll_sketch_agg_double(F.col(c).cast("double"), RANKS).alias(f"{c}_s")] if c in NUMBERS else []))])
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("filled"), F.col(f"{c}_d").alias("distinct"),
                              (F.col(f"{c}_s") if c in NUMBERS else F.lit(None).cast("binary")).alias("spread"))
                     for c in lines.columns])
    codes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CODES])
    counts = (lines.select(month, F.explode(codes).alias("code")).where("code.value is not null")
              .groupBy("load_month", "code.column_name", "code.value").agg(F.count("*").alias("n"))
              .groupBy("load_month", "column_name").agg(F.collect_list(F.struct("value", "n")).alias("counts")))
    return (sketched.select("load_month", "rows", F.explode(each).alias("c")).select("load_month", "rows", "c.*")
            .join(counts, ["load_month", "column_name"], "left")
            .select("load_month", "column_name", "rows", "filled", "distinct", "spread", "counts"))


def drift_report(summaries: DataFrame) -> DataFrame:
    """How far each load's values differ from those of all earlier loads together.

    For numbers it is the largest difference between the shares of values up to any bound, for codes the
    share of values that would have to change. It is null for other columns and where either side is empty.
    """
    before = Window.partitionBy("column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    known = summaries.withColumns({"past": F.coalesce(F.sum("filled").over(before), F.lit(0)),
                                   "past_spread": F.kll_merge_agg_double("spread").over(before)})
    # Equally spaced ranks of both sides in one order: where they are most out of step, the shares differ most.
    ranks = F.array(*[F.lit((k + 0.5) / POINTS) for k in range(POINTS)])
    sides = F.array(*[F.struct(F.kll_sketch_get_quantile_double(c, ranks).alias("values"), F.lit(sign).alias("sign"))
                      for c, sign in (("spread", 1), ("past_spread", -1))])
    upto = Window.partitionBy("load_month", "column_name").orderBy("value")
    apart = (known.where(F.col("column_name").isin(*NUMBERS) & (F.col("filled") > 0) & (F.col("past") > 0))
             .select("load_month", "column_name", F.explode(sides).alias("side"))
             .select("load_month", "column_name", "side.sign", F.explode("side.values").alias("value"))
             .withColumn("ahead", F.sum("sign").over(upto))
             .groupBy("load_month", "column_name").agg((F.max(F.abs("ahead")) / POINTS).alias("apart")))
    # What two distributions have in common is the lesser share of each value, so values that a load lacks don't matter.
    own = Window.partitionBy("column_name", "value").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    common = (known.select("load_month", "column_name", "filled", "past", F.explode("counts").alias("c"))
              .select("load_month", "column_name", "filled", "past", "c.value", "c.n")
              .withColumn("past_n", F.coalesce(F.sum("n").over(own), F.lit(0))).where("past > 0")
              .groupBy("load_month", "column_name")
              .agg(F.sum(F.least(F.col("n") / F.col("filled"), F.col("past_n") / F.col("past"))).alias("common")))
    both = (F.col("filled") > 0) & (F.col("past") > 0) & F.col("column_name").isin(*CODES)
    drift = F.when(both, 1 - F.coalesce("common", F.lit(0.0)))
    return (known.join(common, ["load_month", "column_name"], "left").join(apart, ["load_month", "column_name"], "left")
            .select("load_month", "column_name", "rows", (F.col("rows") - F.col("filled")).alias("nulls"),
                    F.hll_sketch_estimate("distinct").alias("distinct_values"), F.coalesce("apart", drift).alias("drift")))


def run_load_drift_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summarise the monthly loads that have no stored summary yet, and report on all from the summaries.

    Lines of months that are summarised already are not read again.
    """
    path = dataset_output(spark, root, out).rstrip("/") + "/load_summaries"
    lines = Tables(spark, root).invoice_lines
    months = [r[0] for r in stored_or_empty(spark, path, SUMMARY).select("load_month").distinct().collect()]
    new = lines.where(~F.trunc("loaded_at", "month").isin(months)) if months else lines
    summarize_loads(new.where("loaded_at is not null")).write.mode("append").parquet(path)
    return drift_report(spark.read.schema(SUMMARY).parquet(path))
