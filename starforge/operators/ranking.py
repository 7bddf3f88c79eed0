"""Global running totals, gap-free sequence numbers and rank scores that scale out.

A window with an ORDER BY and no PARTITION BY runs in a single task. These operators
instead range-partition the rows on the sort order, checkpoint them so partition ids
are fixed, total each partition (one small row per partition), turn those totals into
offsets, and finish with a window per partition. Every task holds one balanced range;
only the per-partition totals are broadcast, and their number is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(df: DataFrame, order: Sequence, measures: dict[str, Column | None],
                   totals: bool = False, partitions: int | None = None) -> DataFrame:
    """For each ``name: measure``, add ``name`` = sum of the measure over all rows up to and
    including this one in ``order`` (a total order; break ties with a key). A ``None``
    measure counts rows, numbering them 1..n. With ``totals``, ``name_total`` carries the
    grand total too. All measures share one range partitioning and one checkpoint.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _cols(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(measures)
    staged = df
    for i, name in enumerate(names):
        m = measures[name]
        staged = staged.withColumn(f"_rt_m{i}", m if m is not None else F.lit(1).cast("bigint"))
    staged = (staged.repartitionByRange(n, *order)
                    .withColumn("_rt_pid", F.spark_partition_id())
                    .checkpoint(eager=True))
    per_part = staged.groupBy("_rt_pid").agg(
        *[F.sum(f"_rt_m{i}").alias(f"_rt_p{i}") for i in range(len(names))])
    before = Window.orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_part.select(
        "_rt_pid",
        *[F.coalesce(F.sum(f"_rt_p{i}").over(before),
                     F.lit(0).cast(per_part.schema[f"_rt_p{i}"].dataType)).alias(f"_rt_o{i}")
          for i in range(len(names))],
        *[F.sum(f"_rt_p{i}").over(everything).alias(f"_rt_t{i}") for i in range(len(names))])
    within = (Window.partitionBy("_rt_pid").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    result = staged.join(F.broadcast(offsets), "_rt_pid")
    for i, name in enumerate(names):
        result = result.withColumn(name, F.col(f"_rt_o{i}") + F.sum(f"_rt_m{i}").over(within))
        if totals:
            result = result.withColumn(f"{name}_total", F.col(f"_rt_t{i}"))
    internal = [c for c in result.columns if c.startswith("_rt_")]
    return result.drop(*internal)


def running_total(df: DataFrame, order: Sequence, measure: Column | None = None,
                  out: str = "running", total: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``measure`` (1 by default) in ``order``; with ``total``,
    also the grand total under that name."""
    result = running_totals(df, order, {out: measure}, totals=total is not None,
                            partitions=partitions)
    if total:
        result = result.withColumnRenamed(f"{out}_total", total)
    return result


def sequence_numbers(df: DataFrame, order: Sequence, out: str = "seq") -> DataFrame:
    """Number rows 1..n without gaps in ``order`` (a total order)."""
    return running_total(df, order, None, out)


def count_strictly_before(df: DataFrame, value: str, worse_first: bool, out: str,
                          total: str) -> DataFrame:
    """For each row, how many rows have a strictly worse ``value``, and the row count.

    Equal values collapse to one row with their count before the running total, so a
    value shared by a third of all rows costs one row, not a third of the table.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col(value).desc() if worse_first else F.col(value).asc()]
    # Order "worse first": worse rows come before better ones.
    ranked = running_total(counts, order, F.col("_cnt"), "_upto", total)
    ranked = ranked.select(value, (F.col("_upto") - F.col("_cnt")).alias(out), total)
    return df.join(ranked, value, "left")


def count_strictly_worse(df: DataFrame, metrics: dict[str, tuple[str, bool]], total: str) -> DataFrame:
    """For several metrics at once, how many rows have a strictly worse value.

    ``metrics`` maps an output column to ``(value column, worse_first)``: with
    ``worse_first`` larger values are worse, otherwise smaller ones are. Each metric's
    equal values collapse to one row with their count; the value counts of all metrics
    are stacked and ranked in one range-partitioned running total, and each metric's
    count restarts from its own first row. ``total`` receives the number of rows.
    """
    stacked = None
    for i, (out, (col, worse_first)) in enumerate(metrics.items()):
        counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
        key = (-F.col("_v") if worse_first else F.col("_v")).cast("decimal(38,6)")
        part = counts.select(F.lit(i).alias("_metric"), key.alias("_key"),
                             F.col("_v").cast("string").alias("_join"), "_cnt")
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = running_totals(stacked, [F.col("_metric").asc(), F.col("_key").asc_nulls_first()],
                            {"_upto": F.col("_cnt")})
    starts = ranked.groupBy("_metric").agg(F.min(F.col("_upto") - F.col("_cnt")).alias("_base"),
                                           F.sum("_cnt").alias("_n"))
    ranked = ranked.join(starts, "_metric").select(
        "_metric", "_join", (F.col("_upto") - F.col("_cnt") - F.col("_base")).alias("_worse"), "_n")
    out_df = df
    for i, (out, (col, _)) in enumerate(metrics.items()):
        r = ranked.filter(F.col("_metric") == i).select(
            F.col("_join").alias(f"_j{i}"), F.col("_worse").alias(out), F.col("_n").alias(f"_n{i}"))
        out_df = out_df.join(r, F.col(col).cast("string").eqNullSafe(r[f"_j{i}"]), "left").drop(f"_j{i}")
    out_df = out_df.withColumn(total, F.col("_n0"))
    return out_df.drop(*[f"_n{i}" for i in range(len(metrics))])


def quantile_score(worse_count: Column, n: Column, buckets: int = 5) -> Column:
    """Score 1..buckets from a rank: 1 + floor(buckets * (rank - 1) / n), rank = worse + 1."""
    return (F.lit(1) + F.floor(F.lit(buckets) * worse_count / n)).cast("int")
