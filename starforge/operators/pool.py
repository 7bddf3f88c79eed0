"""Choosing partners from candidate pools and repeatable samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.ranking import running_totals


def assign_from_pools(df: DataFrame, picks: Sequence[tuple[DataFrame, Column, str, str, Column, str]]) -> DataFrame:
    """Give each row one member from each of several pools.

    Each pick is ``(pool, row_group, pool_group, pool_key, draw, out)``: the row takes the
    member of ``pool`` whose ``pool_group`` equals the row's ``row_group``, at index
    floor(draw * size) when that group's members are sorted by ``pool_key``; a row whose
    group has no members gets null.

    All pools are stacked and numbered with one range-partitioned running count over
    (pool, group, member), so even a group holding most of a pool is numbered by many
    tasks; a member's index within its group is its overall rank minus the group's first
    rank. Rows are then joined on (group, index), an equi-join: no pool is gathered into
    arrays or one task.
    """
    stacked = None
    for i, (pool, _, pool_group, pool_key, _, _) in enumerate(picks):
        part = pool.select(F.lit(i).alias("_pool"), F.col(pool_group).cast("string").alias("_grp"),
                           F.col(pool_key).cast("string").alias("_member"))
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = running_totals(stacked, [F.col("_pool").asc(), F.col("_grp").asc_nulls_first(),
                                      F.col("_member").asc()], {"_rank": None})
    sizes = ranked.groupBy("_pool", "_grp").agg(F.min("_rank").alias("_first"),
                                                F.count(F.lit(1)).alias("_size"))
    numbered = ranked.join(sizes, ["_pool", "_grp"]).select(
        "_pool", "_grp", "_member", (F.col("_rank") - F.col("_first")).alias("_idx"))
    out_df = df
    for i, (_, row_group, _, _, draw, out) in enumerate(picks):
        s_i = sizes.filter(F.col("_pool") == i).select(F.col("_grp").alias("_sg"), "_size")
        n_i = numbered.filter(F.col("_pool") == i).select(F.col("_grp").alias("_ng"), "_idx",
                                                         F.col("_member").alias("_pick"))
        staged = (out_df.withColumn("_rg", row_group.cast("string")).withColumn("_draw", draw)
                        .join(s_i, F.col("_rg") == F.col("_sg"), "left")
                        .withColumn("_want", F.floor(F.col("_draw") * F.col("_size"))))
        joined = staged.join(n_i, (F.col("_rg") == F.col("_ng")) & (F.col("_want") == F.col("_idx")), "left")
        out_df = joined.withColumn(out, F.col("_pick")).drop(
            "_rg", "_draw", "_sg", "_size", "_want", "_ng", "_idx", "_pick")
    return out_df


def assign_from_pool(df: DataFrame, pool: DataFrame, row_group: Sequence[Column],
                     pool_group: Sequence[str], pool_key: str, draw: Column, out: str) -> DataFrame:
    """Give each row one member of its group's pool (one group column): see
    ``assign_from_pools``, which does the work for one or several pools at once."""
    if len(row_group) != 1 or len(pool_group) != 1:
        raise ValueError("pools are grouped by one column")
    return assign_from_pools(df, [(pool, row_group[0], pool_group[0], pool_key, draw, out)])


def sample_n(df: DataFrame, n: int, draw: Column, key: str, out: str = "u") -> DataFrame:
    """The ``n`` rows with the smallest draw (ties by key): a repeatable sample without
    replacement. Spark runs this as a distributed top-k: each task keeps its own best n
    and only those are merged."""
    return (df.withColumn(out, draw)
              .orderBy(F.col(out).asc(), F.col(key).asc())
              .limit(n))


def expand(df: DataFrame, count: str, cap: int | None = None, out: str = "slot") -> DataFrame:
    """One row per slot 1..count (capped), none for a count of 0 or less."""
    n = F.col(count) if cap is None else F.least(F.col(count), F.lit(cap))
    return df.withColumn(out, F.explode(F.when(n > 0, F.sequence(F.lit(1), n.cast("int")))
                                        .otherwise(F.array().cast("array<int>"))))
