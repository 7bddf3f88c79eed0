"""Structured Streaming jobs over arriving sales-line files.

Both jobs read new Parquet files with the declared schema and process them in
micro-batches through ``foreachBatch``. Progress (which files were processed) lives in
the query's checkpoint folder, so a stopped job restarts where it left off. Every write
appends rows marked with the number of their micro-batch, and a micro-batch that runs
again appends equal rows, which count once when the tables are read. The stored tables
and the checkpoint folder belong together: start all of them anew or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.dates import delay_micros
from starforge.plans.common import revenue
from starforge.sources.sinks import stored_or_empty, write_table
from starforge.sources.tables import schema_of
from starforge.streaming.upsert import BATCH, append_batch, compact, read_latest, stored_rows

LATE_AFTER_DAYS = 30
#: Micro-batches between two compactions of the line table.
COMPACT_EVERY = 100


def _source(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("invoice_lines"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store_lines(batch: DataFrame, number: int, table: str, compact_every: int) -> None:
    if number and number % compact_every == 0:
        # Only earlier batches: this one may be running again, and still needs the state before it.
        compact(batch.sparkSession, table, schema_of("invoice_lines"), before=number)
    append_batch(batch, table, number)


def start_latest_lines(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Stream sales lines into ``sink``, from which ``read_latest`` takes the latest version of each line."""
    writer = (_source(spark, landing, max_files).writeStream
              .foreachBatch(lambda batch, number: _store_lines(batch, number, sink, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_latest_lines(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        max_files: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every file now in ``landing`` and return the latest version of each line."""
    _run(start_latest_lines(spark, landing, sink, checkpoint, max_files, compact_every=compact_every))
    return read_latest(spark, sink, schema_of("invoice_lines"))


def daily_sales(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS, count: Column | None = None) -> DataFrame:
    """Lines, units and revenue per (sold_date, dc_id) from current lines that arrived in
    time, with the count of lines that arrived more than ``late_after_days`` late.

    ``count`` is how often a row counts: once by default, -1 for a row to be taken back."""
    count = F.lit(1) if count is None else count
    late = F.coalesce(delay_micros("sold_at", "loaded_at") > F.lit(late_after_days * 86_400_000_000), F.lit(False))
    total = lambda which, value, kind: F.coalesce(F.sum(F.when(which, value * count)), F.lit(0)).cast(kind)
    return lines.groupBy("sold_date", "dc_id").agg(
        total(~late, F.lit(1), "bigint").alias("lines"),
        total(~late, F.col("quantity"), "bigint").alias("units"),
        total(~late, revenue(), "decimal(18,2)").alias("revenue"),
        total(late, F.lit(1), "bigint").alias("late_lines"))


def _daily_changes(spark: SparkSession, lines_table: str, number: int) -> DataFrame:
    """What a stored micro-batch changes in the daily totals: its lines' latest versions count, and
    the versions that were the latest before it are taken back."""
    rows = (stored_rows(spark, lines_table, schema_of("invoice_lines")).where(F.col(BATCH) <= number)
            .select("line_id", "sold_date", "dc_id", "sold_at", "loaded_at", "quantity", "unit_price", BATCH))
    arrived = rows.where(F.col(BATCH) == number).select("line_id").distinct()
    line = F.struct("sold_date", "dc_id", "sold_at", "loaded_at", "quantity", "unit_price")
    # Ordered by a struct, so that a line without an arrival time is kept too.
    versions = (rows.join(arrived, "line_id", "left_semi").groupBy("line_id").agg(
        F.max_by(line, F.struct("loaded_at")).alias("now"),
        F.max_by(F.when(F.col(BATCH) < number, line),
                 F.when(F.col(BATCH) < number, F.struct("loaded_at"))).alias("before")))
    signed = versions.select(F.explode(F.array(F.struct(F.lit(1).alias("count"), F.col("now").alias("line")),
                                               F.struct(F.lit(-1).alias("count"), F.col("before").alias("line"))))
                             .alias("change"))
    return daily_sales(signed.where("change.line is not null").select("change.count", "change.line.*"),
                       count=F.col("count"))


def start_daily_sales(spark: SparkSession, landing: str, lines_table: str, daily_table: str,
                      checkpoint: str, max_files: int | None = None,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Stream sales lines into a line table and keep per-day totals.

    Each micro-batch appends its lines, and then by how much it changes the totals of each day and
    centre. A correction takes its earlier version back, on whatever day that was.
    """
    def apply(batch: DataFrame, number: int) -> None:
        _store_lines(batch, number, lines_table, compact_every)
        changes = _daily_changes(batch.sparkSession, lines_table, number)
        write_table(changes.withColumn(BATCH, F.lit(number).cast("bigint")), daily_table, mode="append")

    return (_source(spark, landing, max_files).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


DAILY_SCHEMA = ("sold_date date, dc_id string, lines bigint, units bigint, revenue decimal(18,2), "
                f"late_lines bigint, {BATCH} bigint")


def read_daily_sales(spark: SparkSession, daily_table: str) -> DataFrame:
    """The daily totals: the sum of all changes, each micro-batch counted once."""
    changes = stored_or_empty(spark, daily_table, DAILY_SCHEMA).dropDuplicates([BATCH, "sold_date", "dc_id"])
    return (changes.groupBy("sold_date", "dc_id").agg(
                F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.sum("late_lines").alias("late_lines"))
            .where("lines + late_lines > 0"))


def stream_daily_sales(spark: SparkSession, landing: str, lines_table: str, daily_table: str,
                       checkpoint: str, max_files: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every file now in ``landing`` and return the daily totals."""
    _run(start_daily_sales(spark, landing, lines_table, daily_table, checkpoint, max_files, compact_every))
    return read_daily_sales(spark, daily_table)
