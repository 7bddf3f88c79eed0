"""A shared current-lines table for running many reports over one sales history.

Every report starts from the current version of each sales line. Run one by one, each
report shuffles the line table on ``line_id`` to find those versions. Storing the current
lines once as a catalog table bucketed and sorted by ``line_id`` lets Spark see that the
data is already partitioned by the key: the per-line window then reads each bucket in
place, with no exchange, for every report that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.dedup import current_lines
from starforge.session import dataset_output
from starforge.sources.tables import Tables


def publish_current_lines(spark: SparkSession, root: str, table: str = "current_invoice_lines",
                          buckets: int = 64, out: str | None = None) -> DataFrame:
    """Store the current sales lines as ``table``, bucketed and sorted by line id, and return
    it. The files live in the dataset's output folder (an external table), so the catalog
    only records where they are. Choose ``buckets`` so a bucket holds a few hundred MB."""
    path = f"{dataset_output(spark, root, out).rstrip('/')}/{table}"
    current = current_lines(Tables(spark, root).invoice_lines)
    (current.write.mode("overwrite").option("path", path).option("compression", "zstd")
            .bucketBy(buckets, "line_id").sortBy("line_id").saveAsTable(table))
    return spark.table(table)


def tables_with_current_lines(spark: SparkSession, root: str,
                              table: str = "current_invoice_lines") -> Tables:
    """Input tables whose ``invoice_lines`` is the stored current-lines table, for passing
    to the report builders (``reports.monthly_kpis``, ``sales.margin_waterfall``, ...)."""
    return Tables(spark, root, overrides={"invoice_lines": spark.table(table)})
