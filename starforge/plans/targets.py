"""Customer targets broken down by province and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import fold
from starforge.operators.weights import fit_margins, normalize_weights
from starforge.plans.common import customers_current, rule_rows
from starforge.plans.dimensions import build_channels
from starforge.sources.tables import Tables


def customer_target_mix(customers: DataFrame, provinces: DataFrame, rule_values: DataFrame) -> DataFrame:
    """The latest yearly customer target per province and channel.

    Today's active customers, plus one so that no market is shut out, are scaled until each province
    has its share by weight and each channel its market share. A negative weight or share raises an error.
    """
    yearly = rule_rows(rule_values, "customer_target").agg(F.max_by("value", F.col("member").cast("int"))).first()[0]
    areas = normalize_weights(provinces.select("province_id", "weight"), "weight", (), "area_share")
    channels = build_channels(rule_values).select(F.col("channel_name").alias("channel"), "market_share", "share_norm")
    if areas.where("weight < 0").count() or channels.where("market_share < 0").count():
        raise ValueError("weights and shares must not be negative")
    counts = (customers_current(customers).where("is_active")
              .groupBy(fold("province_id").alias("_p"), fold("channel").alias("_c")).agg(F.count("*").alias("active")))
    # Both tables are small rule tables; each province gets the list of channels.
    every = channels.agg(F.collect_list(F.struct("channel", "share_norm"))).first()[0]
    listed = F.array(*[F.struct(F.lit(c["channel"]).alias("channel"), F.lit(c["share_norm"]).alias("share")) for c in every])
    grid = (areas.select("province_id", "area_share", F.explode(listed).alias("c"))
            .select("province_id", F.col("c.channel").alias("channel"), (F.col("area_share") * yearly).alias("area_total"),
                    (F.col("c.share") * yearly).alias("channel_total")))
    cells = (grid.join(counts, (fold("province_id") == F.col("_p")) & (fold(grid["channel"]) == F.col("_c")), "left")
             .select("province_id", grid["channel"], "area_total", "channel_total", F.coalesce("active", F.lit(0).cast("long")).alias("active"))
             .withColumn("target", F.col("active") + 1.0))
    return (fit_margins(cells, "target", "province_id", "area_total", "channel", "channel_total")
            .select("province_id", "channel", "active", "target"))


def run_customer_target_mix(spark: SparkSession, root: str) -> DataFrame:
    """Break the yearly customer target down by province and channel."""
    t = Tables(spark, root)
    return customer_target_mix(t.customers, t.provinces, t.rule_values)
