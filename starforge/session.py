"""Session helpers: a local session for development, and where stored tables go."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.starforge.output.dir"


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "starforge") -> SparkSession:
    """A session tuned for a single machine: AQE on, UI off, UTC, small shuffles.

    On a cluster use the cluster's own session; every job only needs
    ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.parquet.compression.codec", "zstd")
    )
    if checkpoint_dir:
        builder = (builder.config("spark.checkpoint.dir", checkpoint_dir)
                          .config("spark.sql.warehouse.dir", checkpoint_dir.rstrip("/") + "/warehouse"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one inside the warehouse folder,
    which every executor can reach too (never a machine-local temporary folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at ``spark.checkpoint.dir`` when it has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def dataset_output(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Output folder for tables built from the inputs under ``root``: ``out`` when given,
    else a folder of the session's output folder named after ``root``, so tables built
    from different inputs never mix (incremental jobs merge into what is stored there)."""
    if out:
        return out
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", root.rstrip("/").rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_dir(spark).rstrip('/')}/{name}-{digest}"


def output_dir(spark: SparkSession, out: str | None = None) -> str:
    """Where jobs store their tables: ``out``, else ``spark.starforge.output.dir``,
    else a ``tables`` folder under the shared checkpoint folder."""
    if out:
        return out
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return shared_dir(spark).rstrip("/") + "/tables"
