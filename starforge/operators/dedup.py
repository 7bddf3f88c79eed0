"""Keeping one row per key: latest version, first row by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence, order: Sequence) -> DataFrame:
    """One row per key: the first row in ``order`` (sort expressions, ties broken by the caller).

    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle, so
    each task forwards at most one candidate per key; a key with many versions never
    moves all of them across the network.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def latest_per_key(df: DataFrame, keys: Sequence, version_col: str) -> DataFrame:
    """One row per key with the greatest ``version_col``.

    Rows equal in key and version are copies, so which copy survives does not matter.
    """
    return first_per_key(df, keys, [F.col(version_col).desc_nulls_last()])


def current_lines(lines: DataFrame) -> DataFrame:
    """Current sales lines: per ``line_id`` the row with the latest ``loaded_at``."""
    return latest_per_key(lines, ["line_id"], "loaded_at")
