"""Running stock on hand from the movement stream.

Spark's streaming state does the work: ``dropDuplicates("move_id")`` remembers every
movement already counted (re-sent copies are dropped even when they arrive much
later), and a streaming aggregation keeps the totals per (SKU, location). The state is
kept on disk, so it may outgrow the executors' memory. In update mode each micro-batch
emits only the totals it changed, which ``foreachBatch`` appends to the stored ones; the
latest of each key counts. State and progress live in the checkpoint folder, so a
restart continues exactly where the job stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.text import norm
from starforge.sources.tables import schema_of
from starforge.streaming.upsert import BATCH, append_batch, read_latest

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BALANCE_SCHEMA = (T.StructType().add("sku", "string").add("location_id", "string").add("total_in", "long")
                  .add("total_out", "long").add("on_hand", "long").add("last_moved_at", "timestamp_ntz"))


def balance_updates(moves: DataFrame) -> DataFrame:
    """Streaming totals per (SKU, location), counting each move id once."""
    unique = moves.dropDuplicates(["move_id"])
    return (unique.groupBy(norm("sku").alias("sku"), F.col("location_id"))
                  .agg(F.sum("qty_in").cast("bigint").alias("total_in"),
                       F.sum("qty_out").cast("bigint").alias("total_out"),
                       F.max("moved_at").alias("last_moved_at"))
                  .withColumn("on_hand", F.col("total_in") - F.col("total_out"))
                  .select("sku", "location_id", "total_in", "total_out", "on_hand", "last_moved_at"))


def start_stock_balance(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema_of("stock_moves"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (balance_updates(reader.parquet(landing)).writeStream.outputMode("update")
              .foreachBatch(lambda changed, number: append_batch(changed, table, number))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    # A query takes the session's settings when it starts.
    earlier = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, earlier) if earlier else spark.conf.unset(STATE_STORE)


def stream_stock_balance(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Process every movement file now in ``landing`` and return the balance table."""
    q = start_stock_balance(spark, landing, table, checkpoint, max_files)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_latest(spark, table, BALANCE_SCHEMA, ["sku", "location_id"], BATCH)
