"""Keeping the latest version of each key in a stored table, one batch at a time.

Storing a batch only appends its rows, so the work follows the batch's own size. Reading keeps the
newest version of each key. Nothing stored is ever replaced: a job killed at any point loses
nothing, and rows that it had already appended count once when their batch runs again.

``compact`` writes the newest versions as a new generation of the table, and then makes it the
current one by appending its number to a small list. Files of older generations stay for running
readers; remove them by your own retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.dedup import latest_per_key
from starforge.sources.sinks import stored_or_empty, write_table

BATCH = "_batch"


def _generation(spark: SparkSession, path: str) -> int:
    numbers = stored_or_empty(spark, f"{path}/generations", "generation int")
    return numbers.agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]


def append_batch(batch: DataFrame, path: str, number: int = 0) -> None:
    """Store a batch. ``number`` marks its rows, for jobs that look back at the state before a batch."""
    rows = batch.withColumn(BATCH, F.lit(number).cast("bigint"))
    write_table(rows, f"{path}/rows-{_generation(batch.sparkSession, path)}", mode="append")


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored rows, replaced versions among them, with the number of their batch in ``_batch``."""
    return stored_or_empty(spark, f"{path}/rows-{_generation(spark, path)}",
                           T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str] = ("line_id",),
                version: str = "loaded_at") -> DataFrame:
    """The row with the greatest ``version`` of each ``key``; empty when nothing is stored yet."""
    return latest_per_key(stored_rows(spark, path, schema), key, version).drop(BATCH)


def compact(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str] = ("line_id",),
            version: str = "loaded_at", before: int | None = None) -> None:
    """Drop replaced versions by writing a new generation, with only the batches numbered below ``before``
    if it is given. Run it in the job that stores the batches, between two of them."""
    rows = stored_rows(spark, path, schema)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    generation = _generation(spark, path) + 1
    # What a killed run left in this generation are versions that the table holds anyway.
    write_table(latest_per_key(rows, key, version), f"{path}/rows-{generation}", mode="append")
    write_table(spark.createDataFrame([(generation,)], "generation int").coalesce(1), f"{path}/generations",
                mode="append")
