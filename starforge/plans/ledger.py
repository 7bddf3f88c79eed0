"""General ledger: double-entry postings of sales and fleet depreciation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.dimensions import VEHICLES_CTE, vehicles_of
from starforge.plans.sales import WATERFALL_CTE, invoice_rollup, margin_waterfall
from starforge.plans.workforce import accumulated_depreciation
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

YEARS = range(2021, 2026)


def postings(documents: DataFrame, entry_type: str, document_id: Column, entry_date: Column,
             accounts: dict[str, Column]) -> DataFrame:
    """One row per document and account with an amount. Positive amounts are debits, negative ones
    credits. A document whose amounts don't add up to zero stops the job.

    Each document is one input row, so that balancing it needs no shuffle.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("account"), F.coalesce(amount, F.lit(0)).cast("decimal(18,2)").alias("amount"))
                        for name, amount in accounts.items()])
    total = F.aggregate("entries", F.lit(0).cast("decimal(28,2)"), lambda s, e: (s + e["amount"]).cast("decimal(28,2)"))
    unbalanced = F.raise_error(F.concat(F.lit(f"unbalanced document of type {entry_type}: "),
                                        F.coalesce("document_id", F.lit("without id"))))
    side = lambda sign: F.greatest(F.col("amount") * sign, F.lit(0)).cast("decimal(18,2)")
    return (documents.select(document_id.alias("document_id"), entry_date.alias("entry_date"), entries.alias("entries"))
            .select("document_id", "entry_date", F.inline(F.when(total == 0, F.col("entries")).otherwise(unbalanced)))
            .where("amount <> 0")
            .select(F.lit(entry_type).alias("entry_type"), "document_id", "account", "entry_date",
                    side(1).alias("debit"), side(-1).alias("credit")))


def sales_postings(waterfall: DataFrame) -> DataFrame:
    """Receivables, sales, taxes and cost of every invoice, without its cancelled lines."""
    cancelled = F.coalesce(F.lower(F.trim("invoice_status")) == "cancelled", F.lit(False))
    invoices = invoice_rollup(waterfall.where(~cancelled), extra=[F.sum("cost").cast("decimal(18,2)").alias("cost")])
    return postings(invoices, "Ventas", F.col("invoice_no"), F.col("invoice_date"), {
        "Cuentas por Cobrar": F.col("payable"), "Ventas": -F.col("net"), "ISC por Pagar": -F.col("excise"),
        "ITBIS por Pagar": -F.col("vat"), "Costo de Ventas": F.col("cost"), "Inventario": -F.col("cost")})


def depreciation_postings(vehicles: DataFrame, years: range = YEARS) -> DataFrame:
    """What each vehicle loses in value in each year."""
    age = lambda year: F.greatest(year - F.col("build_year"), F.lit(0))
    by_year = vehicles.withColumn("year", F.explode(F.array(*map(F.lit, years))))
    loss = accumulated_depreciation(age(F.col("year"))) - accumulated_depreciation(age(F.col("year") - 1))
    return postings(by_year, "Depreciación", F.concat("vehicle_id", F.lit("-"), "year"),
                    F.make_date("year", F.lit(12), F.lit(31)),
                    {"Gasto de Depreciación": loss, "Depreciación Acumulada": -loss})


def run_ledger_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the balanced postings of all invoices and of the fleet's depreciation as ``ledger``."""
    t = Tables(spark, root)
    sales = sales_postings(margin_waterfall(t.invoice_lines, t.products, t.tax_rules))
    return store(spark, sales.unionByName(depreciation_postings(vehicles_of(t))), "ledger", dataset_output(spark, root, out))


LEDGER_SQL = f"""
WITH {WATERFALL_CTE}, {VEHICLES_CTE},
i AS (SELECT invoice_no, min(sold_date) AS day, coalesce(sum(net), 0) AS net, coalesce(sum(excise), 0) AS excise,
             coalesce(sum(vat), 0) AS vat, coalesce(sum(cost), 0) AS cost
      FROM wf WHERE lower(trim(invoice_status)) IS DISTINCT FROM 'cancelled' GROUP BY invoice_no),
y AS (SELECT vehicle_id, y, purchase_value AS pv, CAST(depreciation AS DECIMAL(12,6)) AS d,
             CAST(greatest(y - build_year, 0) AS DECIMAL(10,0)) AS a1, CAST(greatest(y - 1 - build_year, 0) AS DECIMAL(10,0)) AS a0
      FROM veh, range(2021, 2026) r(y) WHERE depreciation IS NOT NULL),
d AS (SELECT vehicle_id || '-' || y AS id, make_date(y, 12, 31) AS day,
             round(least(pv, pv * d * a1), 2) - round(least(pv, pv * d * a0), 2) AS loss FROM y),
p AS (SELECT 'Ventas' AS entry_type, invoice_no AS document_id, 'Cuentas por Cobrar' AS account, day, net + excise + vat AS amount FROM i
      UNION ALL SELECT 'Ventas', invoice_no, 'Ventas', day, -net FROM i
      UNION ALL SELECT 'Ventas', invoice_no, 'ISC por Pagar', day, -excise FROM i
      UNION ALL SELECT 'Ventas', invoice_no, 'ITBIS por Pagar', day, -vat FROM i
      UNION ALL SELECT 'Ventas', invoice_no, 'Costo de Ventas', day, cost FROM i
      UNION ALL SELECT 'Ventas', invoice_no, 'Inventario', day, -cost FROM i
      UNION ALL SELECT 'Depreciación', id, 'Gasto de Depreciación', day, loss FROM d
      UNION ALL SELECT 'Depreciación', id, 'Depreciación Acumulada', day, -loss FROM d)
SELECT entry_type, document_id, account, day AS entry_date, CAST(greatest(amount, 0) AS DECIMAL(18,2)) AS debit,
       CAST(greatest(-amount, 0) AS DECIMAL(18,2)) AS credit
FROM p WHERE amount <> 0"""
