"""What customers have paid for each invoice, also with payments that name none."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.dimensions import materialize
from starforge.plans.sales import invoice_rollup, margin_waterfall
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

#: Days after an invoice within which a payment without a number may settle it.
WINDOW_DAYS = 120
_MONEY = "decimal(18,2)"


def accept_in_order(pairs: DataFrame, order: list[str], left: str, right: str) -> DataFrame:
    """Pairs taken one by one in ``order``, each if neither of its two members is taken yet.

    ``order`` must tell all pairs apart. Any pair that comes first for both of its members is taken
    whatever happens elsewhere, so all such pairs are accepted at once, their members' other pairs
    go, and the next round finds new first ones. Few rounds do where members have few pairs.
    """
    accepted, rest = pairs.limit(0), materialize(pairs)
    while not rest.isEmpty():
        place = F.struct(*order)
        first = [F.min(place).over(Window.partitionBy(c)) for c in (left, right)]
        taken = materialize(rest.select("*", *[f.alias(f"_{i}") for i, f in enumerate(first)])
                            .where((F.col("_0") == place) & (F.col("_1") == place)).drop("_0", "_1"))
        accepted = accepted.unionByName(taken)
        rest = materialize(rest.join(taken.select(left), left, "left_anti").join(taken.select(right), right, "left_anti"))
    return accepted


class Settlement(NamedTuple):
    """Invoices with their balances, which payment went to which, and payments left over."""

    invoices: DataFrame
    applications: DataFrame
    unapplied: DataFrame


def settle_invoices(invoices: DataFrame, payments: DataFrame) -> Settlement:
    """Apply each payment to the invoice it names, or else to an open one that it just covers.

    ``invoices`` has ``invoice_no``, ``invoice_date`` and ``payable``. Money is paid in whole units,
    rounded up, so a payment without a known number may settle an invoice whose balance it exceeds by
    less than 1, up to 120 days after the invoice. Candidates meet by whole amount and by period, not by
    comparing all of them; those with the fewest days between are taken first, and each payment and each
    invoice once.
    """
    paid = materialize(payments.dropDuplicates(["payment_id"])
                       .select("payment_id", "invoice_no", F.to_date("paid_at").alias("paid_on"), "amount"))
    named = paid.join(invoices.select("invoice_no"), "invoice_no", "left_semi")
    loose = materialize(paid.join(invoices.select("invoice_no"), "invoice_no", "left_anti").drop("invoice_no"))
    sums = named.groupBy("invoice_no").agg(F.sum("amount").alias("paid_named"), F.max("paid_on").alias("last_named"))
    known = materialize(invoices.select("invoice_no", "invoice_date", "payable").join(sums, "invoice_no", "left")
                        .withColumn("open", F.col("payable") - F.coalesce("paid_named", F.lit(0))))

    period = lambda day: F.floor(F.datediff(day, F.lit("2000-01-01").cast("date")) / (WINDOW_DAYS + 1))
    both = lambda value: F.explode(F.array(value, value + 1))
    wanted = (known.where("open > 0").select("invoice_no", "invoice_date", "open", both(F.floor("open")).alias("whole"))
              .select("*", both(period("invoice_date")).alias("period")))
    days = F.datediff("paid_on", "invoice_date")
    pairs = (loose.withColumns({"whole": F.floor("amount"), "period": period("paid_on")}).join(wanted, ["whole", "period"])
             .where((F.col("amount") >= F.col("open")) & (F.col("amount") < F.col("open") + 1) & days.between(0, WINDOW_DAYS))
             .select("payment_id", "invoice_no", days.alias("days"), "amount", "paid_on"))
    matched = materialize(accept_in_order(pairs, ["days", "payment_id", "invoice_no"], "payment_id", "invoice_no"))

    done = known.join(matched.select("invoice_no", F.col("amount").alias("paid_matched"), F.col("paid_on").alias("last_matched")),
                      "invoice_no", "left")
    balance = (F.col("open") - F.coalesce("paid_matched", F.lit(0))).cast(_MONEY)
    last = F.greatest("last_named", "last_matched")
    status = (F.when(balance > 0, F.when(last.isNull(), "open").otherwise("partial")).when(balance > -1, "settled")
              .otherwise("credit"))
    settled = done.select("invoice_no", "invoice_date", F.col("payable").cast(_MONEY).alias("payable"),
                          *[F.coalesce(c, F.lit(0)).cast(_MONEY).alias(c) for c in ("paid_named", "paid_matched")],
                          balance.alias("balance"), last.alias("last_paid"), status.alias("status"))
    applications = (named.select("payment_id", "invoice_no", "amount", F.lit("named").alias("how"))
                    .unionByName(matched.select("payment_id", "invoice_no", "amount", F.lit("matched").alias("how"))))
    return Settlement(settled, applications, loose.join(matched.select("payment_id"), "payment_id", "left_anti"))


def payable_invoices(t: Tables) -> DataFrame:
    """Invoices with what is to be paid for their lines that aren't cancelled."""
    lines = margin_waterfall(t.invoice_lines, t.products, t.tax_rules)
    counts = F.coalesce(F.lower(F.trim("invoice_status")) != "cancelled", F.lit(True))
    due = F.sum(F.when(counts, F.col("net") + F.col("excise") + F.col("vat")).otherwise(0))
    return invoice_rollup(lines, extra=[due.alias("due")]).select("invoice_no", "invoice_date", F.col("due").cast(_MONEY).alias("payable"))


def run_invoice_settlement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the balance of every invoice as ``invoice_settlement``, which payment went to which invoice as
    ``payment_applications``, and the others as ``unapplied_payments``."""
    t = Tables(spark, root)
    found = settle_invoices(materialize(payable_invoices(t)), t.payments)
    target = dataset_output(spark, root, out)
    store(spark, found.applications, "payment_applications", target)
    store(spark, found.unapplied, "unapplied_payments", target)
    return store(spark, found.invoices, "invoice_settlement", target)
