"""Conforming tables to a declared schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def type_default(dtype: T.DataType) -> Column:
    """The fill value for a missing column: '' for text, 0 for numbers, 1900-01-01 for
    dates, false for booleans, else null."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1900, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(dt.datetime(1900, 1, 1)).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(None).cast(dtype)


def conform(df: DataFrame, schema: T.StructType | str,
            defaults: Mapping[str, object] | None = None, on_error: str = "raise") -> DataFrame:
    """Cast present columns, add missing ones with a default, drop extras, reorder.

    Existing nulls stay null. With ``on_error="raise"`` a value that does not fit the
    target type fails the job (ANSI cast); with ``"null"`` it becomes null.
    One ``select``: Catalyst folds it into the scan's projection.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            c = src.cast(field.dataType) if on_error == "raise" else src.try_cast(field.dataType)
        elif field.name in defaults:
            c = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            c = type_default(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str], on_error: str = "raise") -> DataFrame:
    """Cast the named columns; failures raise, or become null with ``on_error="null"``."""
    out = df
    for name, dtype in types.items():
        c = F.col(name).cast(dtype) if on_error == "raise" else F.col(name).try_cast(dtype)
        out = out.withColumn(name, c)
    return out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a per-column default."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})
