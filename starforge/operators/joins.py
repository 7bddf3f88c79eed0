"""Join patterns used by the builders: enrich with defaults, split by parent, keep
matching rows, flatten nested lists, list group members and count by condition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, lookup: DataFrame, on: Sequence[str],
           defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Left equi-join a lookup onto ``df``; unmatched rows take ``defaults``.

    Row count is kept when the lookup has one row per key. A small lookup is broadcast
    by the planner after its size check; a large one is joined by shuffle.
    """
    joined = df.join(lookup, list(on), "left")
    for name, value in (defaults or {}).items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined


def spread_lookup(df: DataFrame, lookup: DataFrame, key: str, spread_by: str, parts: int = 16) -> DataFrame:
    """Left join ``lookup`` (one narrow row per ``key``) onto ``df`` with the rows of each key dealt
    over ``parts`` groups by ``spread_by``, so that no task gets all rows of a frequent key.

    The planner takes the copies of the lookup to be as small as the lookup itself, so it is told not to
    broadcast them: they would all have to fit into the driver's memory."""
    group = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    return df.withColumn("_part", group).join(copies, [key, "_part"], "left").drop("_part").select(
        *df.columns, *[c for c in lookup.columns if c != key])


def split_by_parent(df: DataFrame, parent: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose parent exists, rows whose parent is missing): a semi and an anti join."""
    keys = parent.select(*on).distinct()
    return df.join(keys, list(on), "left_semi"), df.join(keys, list(on), "left_anti")


def keep_matching(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other`` (no columns added, no duplication)."""
    return df.join(other.select(*on), list(on), "left_semi")


def flatten(df: DataFrame, array_col: str, out: str, position: str = "position") -> DataFrame:
    """One row per element of ``array_col``, with its 0-based position; empty or null
    lists give no rows."""
    return df.select("*", F.posexplode(array_col).alias(position, out)).drop(array_col)


def members(df: DataFrame, by: Sequence[str], col: str, out: str = "members") -> DataFrame:
    """Sorted distinct values of ``col`` per group; rows with a null group are skipped."""
    kept = df
    for b in by:
        kept = kept.filter(F.col(b).isNotNull())
    return kept.groupBy(*by).agg(F.sort_array(F.collect_set(col)).alias(out))


def count_where(df: DataFrame, by: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    """Per group, the number of rows meeting each named condition."""
    return df.groupBy(*by).agg(*[F.count_if(c).alias(name) for name, c in conditions.items()])
