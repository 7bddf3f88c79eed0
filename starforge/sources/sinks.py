"""Writing tables: overwrite a named Parquet table and read back the stored copy."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.session import output_dir, shared_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as ZSTD Parquet at ``path``, replacing an earlier copy."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table stored at ``path``, or an empty one if there is nothing yet. Any other failure
    to read it is raised, so that a stored table is never taken for a missing one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store(spark: SparkSession, df: DataFrame, name: str, out: str | None = None,
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as table ``name`` under the output folder and return the stored copy.

    The returned DataFrame reads the written files, so its lineage starts at the
    stored table: downstream jobs and retries never recompute the builder. Columns
    keep their order; partition columns are moved back into place.
    """
    path = f"{output_dir(spark, out).rstrip('/')}/{name}"
    write_table(df, path, partition_by)
    stored = spark.read.parquet(path)
    # Partition columns come back with guessed types; the others only gain nullability.
    kind = lambda table, c: table.schema[c].dataType
    return stored.select(*[stored[c] if kind(stored, c).simpleString() == kind(df, c).simpleString()
                           else stored[c].cast(kind(df, c)).alias(c) for c in df.columns])


def stage(df: DataFrame) -> DataFrame:
    """Write a large intermediate table once to the shared folder and continue from the copy.

    Compressed columns take a small part of the space that a checkpoint of the same rows needs.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    write_table(df, path)
    return read_stored(df.sparkSession, path, df.schema)


def lookup_table(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A small typed table from literal rows; no rows gives a typed empty table."""
    return spark.createDataFrame(list(rows), schema=schema)
