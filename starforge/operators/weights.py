"""Weight tables: normalise, check sums, and allocate rows in proportion to weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir


def _group_cols(by: Sequence[str]) -> list[str]:
    return list(by) if by else ["_all"]


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn("_all", F.lit(0))


def normalize_weights(df: DataFrame, weight: str, by: Sequence[str] = (), out: str = "share",
                      digits: int | None = None, on_zero: str = "raise") -> DataFrame:
    """``out = weight / sum(weight)`` within each group (overall without ``by``).

    A null weight counts as 0. A group summing to 0 raises (``on_zero="raise"``) or
    gets equal shares (``on_zero="equal"``). The group totals are an aggregate joined
    back on the group keys, so the work is partitioned by group.
    """
    keys = _group_cols(by)
    base = _with_group(df, by)
    w = F.coalesce(F.col(weight).cast("double"), F.lit(0.0))
    totals = base.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
        F.sum(w).alias("_wsum"), F.count(F.lit(1)).alias("_wcnt"))
    # Null group keys form a group of their own, so the totals join back null-safely.
    cond = [base[k].eqNullSafe(totals[f"_k{i}"]) for i, k in enumerate(keys)]
    joined = base.join(totals, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    share = w / F.col("_wsum")
    if on_zero == "raise":
        share = F.when(F.col("_wsum") == 0,
                       F.raise_error(F.lit("weight group sums to zero"))).otherwise(share)
    else:
        share = F.when(F.col("_wsum") == 0, F.lit(1.0) / F.col("_wcnt")).otherwise(share)
    if digits is not None:
        share = F.round(share.cast("decimal(38,18)"), digits).cast("double")
    result = joined.withColumn(out, share).drop("_wsum", "_wcnt")
    return result if by else result.drop("_all")


def check_weights(df: DataFrame, weight: str, by: Sequence[str] = (),
                  tolerance: float | Column = 0.02) -> DataFrame:
    """Per group: members, total (null weights as 0) and ``ok = |total - 1| <= tolerance``.

    Never raises: a failed check is a row with ``ok = false``.
    """
    keys = _group_cols(by)
    base = _with_group(df, by)
    tol = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    result = (base.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("members"),
                       F.sum(F.coalesce(F.col(weight).cast("double"), F.lit(0.0))).alias("total"))
                  .withColumn("tolerance", tol)
                  .withColumn("ok", F.abs(F.col("total") - F.lit(1.0)) <= F.col("tolerance")))
    return result if by else result.drop("_all")


def fit_margins(cells: DataFrame, value: str, rows: str, row_total: str, columns: str, column_total: str,
                tolerance: float = 1e-9, sweeps: int = 1000) -> DataFrame:
    """Scale ``value`` by a factor of each row and one of each column until both totals are met.

    ``cells`` has one row per cell, each with the wanted total of its row and of its column. Rows and
    columns are scaled in turn (iterative proportional fitting), which changes the totals less and less.
    Negative or missing totals, rows and columns that add up to different sums, and totals that can't be
    met because all their cells are 0 raise an error.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    sides = ((rows, row_total), (columns, column_total))
    sums = [cells.groupBy(key).agg(F.max(total).alias("total")).agg(
        F.sum("total").alias("sum"), F.min("total").alias("least"), F.count_if(F.col("total").isNull()).alias("missing")).first()
        for key, total in sides]
    if not cells.isEmpty():
        if any(s["missing"] or s["least"] < 0 for s in sums):
            raise ValueError("totals must not be missing or negative")
        if abs(sums[0]["sum"] - sums[1]["sum"]) > 1e-9 * max(s["sum"] for s in sums):
            raise ValueError(f"rows add up to {sums[0]['sum']}, columns to {sums[1]['sum']}")
    scaled = cells.withColumn(value, F.col(value).cast("double"))
    before = float("inf")
    for _ in range(0, sweeps, 5):
        for key, total in sides * 5:
            own = F.sum(value).over(Window.partitionBy(key))
            scaled = scaled.withColumn(value, F.when(own > 0, F.col(value) * F.col(total) / own).otherwise(0.0))
        scaled = scaled.checkpoint()
        off = [F.max(F.abs(F.col("sum") - F.col("total")) / F.greatest("total", F.lit(1e-300))) for _ in sides]
        worst = max(scaled.groupBy(key).agg(F.sum(value).alias("sum"), F.max(total).alias("total")).agg(error).first()[0] or 0
                    for (key, total), error in zip(sides, off))
        if worst <= tolerance:
            return scaled
        if worst > 0.999 * before:
            break
        before = worst
    raise ValueError(f"totals can't be met: still off by {worst:.2g} of a total")


def cumulative_bounds(weights: DataFrame, member: str, weight: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """Turn a weight table into [lo, hi) intervals of [0, 1) per group.

    Members are taken in name order; each interval's width is its normalised weight, and
    the last bound of every group is forced to 1 so rounding never leaves a gap. Zero
    weights give empty intervals and so receive no rows. This runs on the small rule
    table only.
    """
    keys = _group_cols(by)
    base = (_with_group(weights, by)
            .withColumn("_w", F.coalesce(F.col(weight).cast("double"), F.lit(0.0)))
            .filter(F.col("_w") > 0))
    upto = Window.partitionBy(*keys).orderBy(member).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    last = Window.partitionBy(*keys).orderBy(F.col(member).desc())
    bounds = (base
              .withColumn("_cum", F.sum("_w").over(upto))
              .withColumn("_tot", F.sum("_w").over(whole))
              .withColumn("_is_last", F.row_number().over(last) == 1)
              .withColumn("hi", F.when(F.col("_is_last"), F.lit(1.0))
                          .otherwise(F.col("_cum") / F.col("_tot")))
              # Each interval begins exactly where the one before ends, so no draw falls between them.
              .withColumn("lo", F.lag("hi", 1, 0.0).over(Window.partitionBy(*keys).orderBy(member))))
    return bounds.select(*keys, member, "lo", "hi")


def assign_weighted(df: DataFrame, bounds: DataFrame, draw: Column, member: str, out: str,
                    on: Sequence[tuple[Column, str]] = ()) -> DataFrame:
    """Give each row the member whose interval holds ``draw``; ``on`` pairs row group
    expressions with the bounds' group columns. Rows of a group without weights get null.

    The bounds table is one row per member, so the join broadcasts it and each row
    probes only its own group's members.
    """
    if not on:
        bounds = bounds if "_all" in bounds.columns else bounds.withColumn("_all", F.lit(0))
        on = [(F.lit(0), "_all")]
    b = bounds.select(F.col(member).alias("_pick"), F.col("lo").alias("_lo"),
                      F.col("hi").alias("_hi"),
                      *[F.col(bcol).alias(f"_b{i}") for i, (_, bcol) in enumerate(on)])
    staged = df.withColumn("_draw", draw)
    for i, (expr, _) in enumerate(on):
        staged = staged.withColumn(f"_g{i}", expr)
    cond = (F.col("_draw") >= F.col("_lo")) & (F.col("_draw") < F.col("_hi"))
    for i in range(len(on)):
        cond = cond & (F.col(f"_g{i}") == F.col(f"_b{i}"))
    joined = staged.join(b, cond, "left")
    drop = ["_draw", "_lo", "_hi"] + [f"_g{i}" for i in range(len(on))] + \
        [f"_b{i}" for i in range(len(on))]
    return joined.withColumn(out, F.col("_pick")).drop(*drop, *([] if out == "_pick" else ["_pick"]))
