"""Validated ingest of raw sales-line and stock-movement files.

Files are read with the declared schema; a file whose own schema differs is refused
before any row is read. Rows are validated with one expression that names the first
failing rule, then split: rejected rows go to a quarantine table with their reason,
accepted rows are cleaned and stored partitioned by year and month so later jobs
prune partitions by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import norm
from starforge.plans.common import product_lookup
from starforge.session import dataset_output, ensure_checkpoint_dir
from starforge.sources.sinks import write_table
from starforge.sources.tables import schema_of


def arrow_type(dtype: T.DataType):
    """The Arrow type Spark writes to Parquet for a declared Spark type."""
    import pyarrow as pa
    simple = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
              T.ShortType: pa.int16(), T.ByteType: pa.int8(), T.DoubleType: pa.float64(),
              T.FloatType: pa.float32(), T.BooleanType: pa.bool_(), T.DateType: pa.date32(),
              T.TimestampNTZType: pa.timestamp("us"), T.TimestampType: pa.timestamp("us", tz="UTC")}
    for cls, arrow in simple.items():
        if isinstance(dtype, cls):
            return arrow
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    if isinstance(dtype, T.ArrayType):
        return pa.list_(arrow_type(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in dtype.fields])
    raise TypeError(f"no Arrow type for {dtype}")


def check_files(spark: SparkSession, paths: Sequence[str], table: str) -> tuple[list[str], list[str]]:
    """Split input files into (accepted, refused) by comparing each file's Parquet schema
    with the declared schema of ``table``.

    Spark lists the files; the footers are then read by the executors (Arrow, one task per
    slice of files), so checking a first load of many thousands of files is parallel.
    Only the file names and a yes/no per file return to the driver.
    """
    import pyarrow as pa

    def signature(schema) -> str:
        """Column names and types, ignoring nullability and metadata. Defined here so it
        travels to the executors by value."""
        import pyarrow as pa

        def norm_type(t):
            if pa.types.is_large_string(t):
                return pa.string()
            if pa.types.is_list(t) or pa.types.is_large_list(t):
                return pa.list_(norm_type(t.value_type))
            if pa.types.is_struct(t):
                return pa.struct([pa.field(t.field(i).name, norm_type(t.field(i).type))
                                  for i in range(t.num_fields)])
            return t
        return "|".join(f"{f.name}:{norm_type(f.type)}" for f in schema)

    declared = schema_of(table)
    expected = signature(pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in declared.fields]))
    files: list[str] = []
    for p in paths:
        files.extend(spark.read.parquet(p).inputFiles())
    files = sorted(set(files))
    if not files:
        return [], []

    def footers(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        for pdf in batches:
            ok = []
            for uri in pdf["file"]:
                fs, path = pafs.FileSystem.from_uri(uri)
                ok.append(signature(pq.read_schema(path, filesystem=fs)) == expected)
            yield pd.DataFrame({"file": pdf["file"], "ok": ok})

    slices = max(1, min(len(files), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    checked = (spark.createDataFrame([(f,) for f in files], "file string").repartition(slices)
                    .mapInPandas(footers, "file string, ok boolean").collect())
    accepted = sorted(r["file"] for r in checked if r["ok"])
    refused = sorted(r["file"] for r in checked if not r["ok"])
    return accepted, refused


def _with_ints(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(n, T.IntegerType()) for n in names])


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else null."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def validate_invoice_lines(lines: DataFrame, products: DataFrame, outlier_factor: int = 10) -> DataFrame:
    """Distinct input rows with ``reject_reason``: the first failing check, or null when accepted."""
    prod = product_lookup(products).select(F.col("sku_n").alias("_sku"), F.col("list_price").alias("_lp"))
    rows = lines.distinct()
    j = rows.join(prod, norm(rows["sku"]) == prod["_sku"], "left")
    reason = first_failure([
        ("unknown_sku", F.col("_sku").isNull()),
        ("null_customer", F.col("customer_id").isNull()),
        ("zero_quantity", F.col("quantity") == 0),
        ("price_outlier", F.coalesce(F.col("unit_price") > F.col("_lp") * F.lit(outlier_factor), F.lit(False))),
    ])
    return j.withColumn("reject_reason", reason).drop("_sku", "_lp")


def clean_invoice_lines(accepted: DataFrame) -> DataFrame:
    return (accepted.withColumn("sku", norm("sku"))
                    .withColumn("invoice_status", F.lower(F.trim("invoice_status"))))


def ingest_invoice_lines(spark: SparkSession, paths: Sequence[str], products: DataFrame,
                         out: str) -> DataFrame:
    """Ingest sales-line files into ``out``: accepted rows under ``invoice_lines`` partitioned
    by sale year and month, rejected rows with their reason under ``invoice_lines_quarantine``,
    refused files listed under ``invoice_lines_refused``. Returns the stored accepted rows."""
    ensure_checkpoint_dir(spark)
    accepted_files, refused = check_files(spark, paths, "invoice_lines")
    write_table(spark.createDataFrame([(f,) for f in refused], "file string"), f"{out}/invoice_lines_refused")
    declared = schema_of("invoice_lines")
    raw = spark.read.schema(declared).parquet(*accepted_files) if accepted_files else \
        spark.createDataFrame([], declared)
    checked = validate_invoice_lines(raw, products).checkpoint(eager=True)
    write_table(checked.filter(F.col("reject_reason").isNotNull()), f"{out}/invoice_lines_quarantine")
    good = clean_invoice_lines(checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"))
    good = good.withColumn("sale_year", F.year("sold_date")).withColumn("sale_month", F.month("sold_date"))
    write_table(good.sortWithinPartitions("sold_date"), f"{out}/invoice_lines", ["sale_year", "sale_month"])
    stored = spark.read.schema(_with_ints(declared, "sale_year", "sale_month")).parquet(f"{out}/invoice_lines")
    return stored.select(*declared.fieldNames())


def run_ingest_invoice_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest sales-line files into ``out``: accepted rows under ``invoice_lines`` partitioned
    by sale year and month, rejected rows with their reason under
    ``invoice_lines_quarantine``, refused files listed under ``invoice_lines_refused``.
    Returns the stored accepted rows."""
    from starforge.sources.tables import read_table, table_path
    target = dataset_output(spark, root, out).rstrip("/") + "/ingest"
    return ingest_invoice_lines(spark, [table_path(root, "invoice_lines")], read_table(spark, root, "products"),
                                target)


def validate_stock_moves(moves: DataFrame, products: DataFrame) -> DataFrame:
    """One row per move id with ``reject_reason``: the first failing check, or null when accepted."""
    prod = product_lookup(products).select(F.col("sku_n").alias("_sku"))
    rows = moves.dropDuplicates(["move_id"])
    j = rows.join(prod, norm(rows["sku"]) == prod["_sku"], "left")
    qi, qo = F.col("qty_in"), F.col("qty_out")
    reason = first_failure([
        ("unknown_sku", F.col("_sku").isNull()),
        ("bad_quantities", ((qi == 0) & (qo == 0)) | ((qi > 0) & (qo > 0)) | (qi < 0) | (qo < 0)),
    ])
    return j.withColumn("reject_reason", reason).drop("_sku")


def ingest_stock_moves(spark: SparkSession, paths: Sequence[str], products: DataFrame, out: str) -> DataFrame:
    """Ingest the movement ledger into ``out`` (accepted by year and month of movement,
    quarantine with reasons). Returns the stored accepted rows."""
    ensure_checkpoint_dir(spark)
    accepted_files, refused = check_files(spark, paths, "stock_moves")
    write_table(spark.createDataFrame([(f,) for f in refused], "file string"), f"{out}/stock_moves_refused")
    declared = schema_of("stock_moves")
    raw = spark.read.schema(declared).parquet(*accepted_files) if accepted_files else \
        spark.createDataFrame([], declared)
    checked = validate_stock_moves(raw, products).checkpoint(eager=True)
    write_table(checked.filter(F.col("reject_reason").isNotNull()), f"{out}/stock_moves_quarantine")
    good = (checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
                   .withColumn("sku", norm("sku")).withColumn("location_type", F.lower(F.trim("location_type")))
                   .withColumn("move_year", F.year("moved_at")).withColumn("move_month", F.month("moved_at")))
    write_table(good.sortWithinPartitions("moved_at"), f"{out}/stock_moves", ["move_year", "move_month"])
    stored = spark.read.schema(_with_ints(declared, "move_year", "move_month")).parquet(f"{out}/stock_moves")
    return stored.select(*declared.fieldNames())


def run_ingest_stock_moves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the movement ledger into ``out`` (accepted by year and month of movement,
    quarantine with reasons). Returns the stored accepted rows."""
    from starforge.sources.tables import read_table, table_path
    target = dataset_output(spark, root, out).rstrip("/") + "/ingest"
    return ingest_stock_moves(spark, [table_path(root, "stock_moves")], read_table(spark, root, "products"), target)


def _select_list(table: str, replace: dict[str, str]) -> str:
    return ", ".join(replace.get(c, f"r.{c}") + f" AS {c}" for c in schema_of(table).fieldNames())


INGEST_INVOICE_LINES_SQL = f"""
WITH p AS (SELECT upper(trim(sku)) AS s, min(list_price) AS lp FROM products GROUP BY ALL),
r AS (SELECT DISTINCT * FROM invoice_lines)
SELECT {_select_list("invoice_lines", {"sku": "upper(trim(r.sku))",
                                       "invoice_status": "lower(trim(r.invoice_status))"})}
FROM r LEFT JOIN p ON upper(trim(r.sku)) = p.s
WHERE p.s IS NOT NULL AND r.customer_id IS NOT NULL AND r.quantity <> 0
  AND NOT coalesce(r.unit_price > p.lp * 10, false)"""

INGEST_STOCK_MOVES_SQL = f"""
WITH p AS (SELECT DISTINCT upper(trim(sku)) AS s FROM products),
r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY loaded_at) AS rn
      FROM stock_moves) WHERE rn = 1)
SELECT {_select_list("stock_moves", {"sku": "upper(trim(r.sku))",
                                     "location_type": "lower(trim(r.location_type))"})}
FROM r JOIN p ON upper(trim(r.sku)) = p.s
WHERE NOT ((qty_in = 0 AND qty_out = 0) OR (qty_in > 0 AND qty_out > 0) OR qty_in < 0 OR qty_out < 0)"""
