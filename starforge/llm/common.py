"""Helpers shared by the corpus operators: tables, stored steps and row samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir
from starforge.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``embeddings``, ``pages``) under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with no lineage left."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fold(id_col: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(folds))


def share_of_rows(id_col: Column, share: Column | float) -> Column:
    """True for a repeatable pseudo-random ``share`` (0 to 1) of the ids."""
    slots = 1 << 30
    share = F.lit(share) if isinstance(share, (int, float)) else share
    return F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(slots)) < share * slots


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
