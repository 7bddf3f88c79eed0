"""Repeatable per-row draws and readable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_52 = 4503599627370496.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def u(key, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """A repeatable uniform value in [0, 1) for a row key and a decision name.

    It is the first 13 hex digits (52 bits) of ``md5('<seed>|<salt>|<key>')`` divided by
    2^52. It depends only on the key, never on partitioning or row order, so every
    allocation is the same on any cluster and on a rerun. The key must not be null.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def key_format(prefix: str, number, width: int) -> Column:
    """``prefix`` plus ``number`` zero-padded to ``width`` digits; longer numbers stay whole."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(number).cast("bigint")))
