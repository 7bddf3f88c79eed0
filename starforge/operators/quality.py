"""Data checks: key uniqueness, null and copy counts, orphan references."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct_keys, repeated_keys (keys on more than one row), extra_rows
    and is_unique. A null key counts as one key value. Partial aggregation keeps the
    shuffle to one row per key and task."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.agg(F.sum("_n").cast("bigint").alias("rows"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
                        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"))
                   .withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
                   .withColumn("extra_rows", F.col("rows") - F.col("distinct_keys"))
                   .withColumn("is_unique", F.col("extra_rows") == 0))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls and repeated rows (rows minus distinct rows).

    Rows are grouped by a 128-bit hash and a mark for each null, so that one scan gives all counts
    and no column's values are shuffled.
    """
    cols = df.columns
    quoted = [F.col(f"`{c}`") for c in cols]
    grouped = df.groupBy(F.xxhash64(*quoted), F.xxhash64(F.lit(1), *quoted),
                         F.array(*[c.isNull() for c in quoted]).alias("_null")).agg(F.count(F.lit(1)).alias("_copies"))
    totals = grouped.agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(F.col("_null")[i], F.col("_copies")).otherwise(0)).alias(f"_n{i}")
          for i in range(len(cols))])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = totals.selectExpr("_rows", "_distinct",
                             f"stack({len(cols)}, {stack}) as (column_name, nulls)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                       F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
                       (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct"))
                       .cast("bigint").alias("repeated_rows"))


def orphan_counts(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Per reference (child table, child column, parent table, parent column): the non-null child
    values with no exactly equal parent value, as ``table_name``, ``column_name``, ``orphans``.

    Every table is scanned once for all its references, and equal values are counted before
    they meet, so neither a join nor a frequent value gathers rows in one task.
    """
    sides = {}
    for number, (child, column, parent, parent_column) in enumerate(references):
        for name, source, is_child in ((child, column, True), (parent, parent_column, False)):
            sides.setdefault(name, []).append(F.struct(F.lit(number).alias("reference"), F.lit(is_child).alias("child"),
                                                       F.col(source).cast("string").alias("value")))
    values = reduce(DataFrame.unionByName, [tables[name].select(F.inline(F.array(*some))) for name, some in sides.items()])
    counted = (values.where("value is not null").groupBy("reference", "value")
               .agg(F.count_if("child").alias("n"), F.bool_and("child").alias("orphan")))
    found = counted.groupBy("reference").agg(F.sum(F.when(F.col("orphan"), F.col("n")).otherwise(0)).alias("orphans"))
    names = F.array(*[F.struct(F.lit(i).alias("reference"), F.lit(r[0]).alias("table_name"), F.lit(r[1]).alias("column_name"))
                      for i, r in enumerate(references)])
    listed = values.sparkSession.range(1).select(F.inline(names))
    return listed.join(found, "reference", "left").select(
        "table_name", "column_name", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))
