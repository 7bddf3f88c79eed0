"""Sales facts: priced lines, the margin waterfall, invoices and ticket measures.

All money is exact decimal arithmetic on unrounded inputs, rounded half up to cents
once per amount. The product catalogue and tax rules are small masters: the planner
broadcasts them after checking their size, so the line table is never shuffled to
price it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import fiscal_year
from starforge.functions.geo import geodesic_km
from starforge.functions.money import mean_money, money
from starforge.functions.text import band, norm
from starforge.operators.dedup import current_lines
from starforge.plans.common import (CURRENT_LINES_CTE, PRODUCT_LOOKUP_CTE, STANDARD_DISCOUNT,
                                    VAT_RATE, dec, lines_with_products)
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables


# ---------------------------------------------------------------- priced lines

def price_lines(lines: DataFrame, products: DataFrame, vat=VAT_RATE,
                discount=STANDARD_DISCOUNT) -> DataFrame:
    """Current lines at catalogue list price: gross = quantity x price, VAT on gross,
    net after the standard discount. Unknown SKUs are dropped; returns keep their sign.
    Carries the product ``category`` for reports."""
    j = lines_with_products(lines, products, "inner")
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("p_list_price").cast("decimal(12,2)")
    return j.select(
        "line_id", "invoice_no", "sold_date", "sku", "quantity",
        F.col("p_list_price").cast("decimal(18,2)").alias("price"),
        money(gross).alias("gross"),
        money(gross * dec(vat)).alias("vat_amount"),
        money(gross * (dec(1) - dec(discount))).alias("net"),
        F.trim("p_category").alias("category"),
    )


PRICED_COLUMNS = ["line_id", "invoice_no", "sold_date", "sku", "quantity", "price", "gross",
                  "vat_amount", "net"]


def run_price_sales_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price the current sales lines and store them as the ``sales_priced`` fact."""
    t = Tables(spark, root)
    priced = price_lines(t.invoice_lines, t.products).select(*PRICED_COLUMNS)
    return store(spark, priced, "sales_priced", dataset_output(spark, root, out))


PRICED_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE}, {PRODUCT_LOOKUP_CTE},
g AS (
  SELECT c.line_id, c.invoice_no, c.sold_date, p.sku_n AS sku, c.quantity,
         CAST(p.list_price AS DECIMAL(18,2)) AS price,
         CAST(c.quantity AS DECIMAL(10,0)) * CAST(p.list_price AS DECIMAL(12,2)) AS g,
         trim(p.category) AS category
  FROM cur c JOIN prod p ON upper(trim(c.sku)) = p.sku_n)
SELECT line_id, invoice_no, sold_date, sku, quantity, price,
       CAST(round(g, 2) AS DECIMAL(18,2)) AS gross,
       CAST(round(g * 0.18, 2) AS DECIMAL(18,2)) AS vat_amount,
       CAST(round(g * 0.95, 2) AS DECIMAL(18,2)) AS net
FROM g"""


def fiscal_year_sales(priced: DataFrame, start_month: int = 7) -> DataFrame:
    """Lines, units, gross, VAT and net per fiscal year (starting ``start_month``) and category."""
    return (priced.groupBy(fiscal_year("sold_date", start_month).cast("int").alias("fiscal_year"),
                           "category")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum("quantity").cast("bigint").alias("units"),
                       F.sum("gross").cast("decimal(18,2)").alias("gross"),
                       F.sum("vat_amount").cast("decimal(18,2)").alias("vat_amount"),
                       F.sum("net").cast("decimal(18,2)").alias("net")))


def run_fiscal_year_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, gross, VAT and net per fiscal year (starting ``start_month``) and category."""
    t = Tables(spark, root)
    return fiscal_year_sales(price_lines(t.invoice_lines, t.products))


FISCAL_YEAR_SALES_SQL = f"""
WITH {CURRENT_LINES_CTE}, {PRODUCT_LOOKUP_CTE},
g AS (
  SELECT c.sold_date, c.quantity, trim(p.category) AS category,
         CAST(c.quantity AS DECIMAL(10,0)) * CAST(p.list_price AS DECIMAL(12,2)) AS g
  FROM cur c JOIN prod p ON upper(trim(c.sku)) = p.sku_n)
SELECT CAST(year(sold_date - INTERVAL 6 MONTH) AS INTEGER) AS fiscal_year, category,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(round(g, 2)) AS DECIMAL(18,2)) AS gross,
       CAST(sum(round(g * 0.18, 2)) AS DECIMAL(18,2)) AS vat_amount,
       CAST(sum(round(g * 0.95, 2)) AS DECIMAL(18,2)) AS net
FROM g GROUP BY ALL"""


# ---------------------------------------------------------------- margin waterfall

def excise_lookup(tax_rules: DataFrame) -> DataFrame:
    """Highest excise rate per normalised (brand, category)."""
    return (tax_rules.groupBy(norm("brand").alias("_tb"), norm("category").alias("_tc"))
                     .agg(F.max("excise_rate").alias("_rate")))


def margin_waterfall(lines: DataFrame, products: DataFrame, tax_rules: DataFrame,
                     vat=VAT_RATE, carry: Sequence[str] = ()) -> DataFrame:
    """Per current line with a known SKU: gross, discount, net, excise on net, VAT on net
    plus excise, cost and margin, each rounded half up from unrounded inputs.

    The price is the line's unit price, else the list price. Extra line attributes used
    by downstream reports are kept (payment, customer, seller, centre, province), and those
    named in ``carry``.
    """
    j = lines_with_products(lines, products, "inner")
    tax = excise_lookup(tax_rules)
    j = j.join(tax, (norm("p_brand") == tax["_tb"]) & (norm("p_category") == tax["_tc"]), "left")
    q = F.col("quantity").cast("decimal(10,0)")
    price = F.coalesce(F.col("unit_price"), F.col("p_list_price")).cast("decimal(12,2)")
    gross_u = (q * price).cast("decimal(30,10)")
    disc_u = (gross_u * F.coalesce(F.col("discount_pct"), F.lit(0.0)).cast("decimal(9,6)")) \
        .cast("decimal(30,10)")
    net_u = gross_u - disc_u
    rate = (F.coalesce(F.col("_rate"), F.lit(0.0)).cast("decimal(9,4)") / dec(100)).cast("decimal(9,6)")
    exc_u = (net_u.cast("decimal(30,10)") * rate).cast("decimal(30,10)")
    vat_u = (net_u + exc_u).cast("decimal(30,10)") * dec(vat)
    cost_u = q * F.col("p_unit_cost").cast("decimal(12,2)")
    margin_u = net_u - cost_u.cast("decimal(30,10)")
    return j.select(
        "line_id", "invoice_no", "sold_date", "customer_id", "sku", "quantity",
        price.cast("decimal(18,2)").alias("price"),
        money(gross_u).alias("gross"), money(disc_u).alias("discount"),
        money(net_u).alias("net"), money(exc_u).alias("excise"), money(vat_u).alias("vat"),
        money(cost_u).alias("cost"), money(margin_u).alias("margin"),
        "payment_type", "seller_id", "dc_id", "province_id", "invoice_status",
        F.trim("p_category").alias("category"), *carry,
    )


WATERFALL_COLUMNS = ["line_id", "invoice_no", "sold_date", "customer_id", "sku", "quantity", "price",
                     "gross", "discount", "net", "excise", "vat", "cost", "margin"]


def run_sales_margin_waterfall(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the full sales fact with every amount as ``sales_fact``."""
    t = Tables(spark, root)
    fact = margin_waterfall(t.invoice_lines, t.products, t.tax_rules).select(*WATERFALL_COLUMNS)
    return store(spark, fact, "sales_fact", dataset_output(spark, root, out))


WATERFALL_CTE = f"""{CURRENT_LINES_CTE}, {PRODUCT_LOOKUP_CTE},
tax AS (SELECT upper(trim(brand)) AS tb, upper(trim(category)) AS tc, max(excise_rate) AS rate
        FROM tax_rules GROUP BY ALL),
wu AS (
  SELECT c.line_id, c.invoice_no, c.sold_date, c.customer_id, p.sku_n AS sku, c.quantity,
         c.payment_type, c.seller_id, c.dc_id, c.province_id, c.invoice_status, trim(p.category) AS category,
         CAST(coalesce(c.unit_price, p.list_price) AS DECIMAL(12,2)) AS price,
         CAST(CAST(c.quantity AS DECIMAL(10,0)) * CAST(coalesce(c.unit_price, p.list_price)
              AS DECIMAL(12,2)) AS DECIMAL(30,10)) AS gross_u,
         CAST(coalesce(c.discount_pct, 0) AS DECIMAL(9,6)) AS d,
         CAST(CAST(coalesce(t.rate, 0) AS DECIMAL(9,4)) / 100 AS DECIMAL(9,6)) AS r,
         CAST(c.quantity AS DECIMAL(10,0)) * CAST(p.unit_cost AS DECIMAL(12,2)) AS cost_u
  FROM cur c JOIN prod p ON upper(trim(c.sku)) = p.sku_n
  LEFT JOIN tax t ON upper(trim(p.brand)) = t.tb AND upper(trim(p.category)) = t.tc),
wn AS (SELECT *, CAST(gross_u * d AS DECIMAL(30,10)) AS disc_u,
              gross_u - CAST(gross_u * d AS DECIMAL(30,10)) AS net_u FROM wu),
we AS (SELECT *, CAST(CAST(net_u AS DECIMAL(30,10)) * r AS DECIMAL(30,10)) AS exc_u FROM wn),
wf AS (
  SELECT line_id, invoice_no, sold_date, customer_id, sku, quantity, payment_type, seller_id,
         dc_id, province_id, invoice_status, category, CAST(price AS DECIMAL(18,2)) AS price,
         CAST(round(gross_u, 2) AS DECIMAL(18,2)) AS gross,
         CAST(round(disc_u, 2) AS DECIMAL(18,2)) AS discount,
         CAST(round(net_u, 2) AS DECIMAL(18,2)) AS net,
         CAST(round(exc_u, 2) AS DECIMAL(18,2)) AS excise,
         CAST(round(CAST(net_u + exc_u AS DECIMAL(30,10)) * 0.18, 2) AS DECIMAL(18,2)) AS vat,
         CAST(round(cost_u, 2) AS DECIMAL(18,2)) AS cost,
         CAST(round(net_u - CAST(cost_u AS DECIMAL(30,10)), 2) AS DECIMAL(18,2)) AS margin
  FROM we)"""

WATERFALL_SQL = f"""
WITH {WATERFALL_CTE}
SELECT line_id, invoice_no, sold_date, customer_id, sku, quantity, price, gross, discount, net,
       excise, vat, cost, margin FROM wf"""


# ---------------------------------------------------------------- invoices

def invoice_rollup(waterfall: DataFrame, credit_terms_days: int = 30, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per invoice: line count, date, customer, summed amounts, payable and due date,
    and any ``extra`` aggregates by their names.

    Invoices are small groups, so partial aggregation shrinks each task's output to one
    row per invoice before the shuffle.
    """
    credit = F.lower(F.trim("payment_type")) == "credit"
    inv = (waterfall.groupBy("invoice_no")
                    .agg(F.min("sold_date").alias("invoice_date"),
                         F.min("customer_id").alias("customer_id"),
                         F.count(F.lit(1)).alias("lines"),
                         *[F.sum(c).cast("decimal(18,2)").alias(c)
                           for c in ("gross", "discount", "net", "excise", "vat")],
                         F.max(credit.cast("int")).alias("_credit"), *extra))
    known = {"_credit", "invoice_no", "invoice_date", "customer_id", "lines", "gross", "discount", "net", "excise", "vat"}
    added = [c for c in inv.columns if c not in known]
    terms = F.when(F.col("_credit") == 1, F.lit(credit_terms_days)).otherwise(F.lit(0))
    return (inv.withColumn("payable", (F.col("net") + F.col("excise") + F.col("vat"))
                           .cast("decimal(18,2)"))
               .withColumn("terms_days", terms.cast("int"))
               .withColumn("due_date", F.date_add("invoice_date", F.col("terms_days")))
               .select("invoice_no", "invoice_date", "customer_id", "lines", "gross", "discount",
                       "net", "excise", "vat", "payable", "terms_days", "due_date", *added))


def invoices(t: Tables) -> DataFrame:
    return invoice_rollup(margin_waterfall(t.invoice_lines, t.products, t.tax_rules))


def run_invoice_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the invoice table built from the line waterfall."""
    return store(spark, invoices(Tables(spark, root)), "invoices", dataset_output(spark, root, out))


INVOICES_CTE = f"""{WATERFALL_CTE},
inv AS (
  SELECT invoice_no, min(sold_date) AS invoice_date, min(customer_id) AS customer_id,
         count(*) AS lines,
         CAST(sum(gross) AS DECIMAL(18,2)) AS gross, CAST(sum(discount) AS DECIMAL(18,2)) AS discount,
         CAST(sum(net) AS DECIMAL(18,2)) AS net, CAST(sum(excise) AS DECIMAL(18,2)) AS excise,
         CAST(sum(vat) AS DECIMAL(18,2)) AS vat,
         CAST(sum(net) + sum(excise) + sum(vat) AS DECIMAL(18,2)) AS payable,
         CAST(CASE WHEN bool_or(lower(trim(payment_type)) = 'credit') THEN 30 ELSE 0 END AS INTEGER)
           AS terms_days
  FROM wf GROUP BY invoice_no)"""

INVOICES_SQL = f"""
WITH {INVOICES_CTE}
SELECT invoice_no, invoice_date, customer_id, lines, gross, discount, net, excise, vat, payable,
       terms_days, CAST(invoice_date + terms_days AS DATE) AS due_date FROM inv"""


def average_ticket(invoices_df: DataFrame) -> DataFrame:
    """Each customer's mean invoice payable to date, at every date it was invoiced.

    Invoices are first summed per (customer, date), so even a customer holding a large
    share of all invoices has at most one row per day in its running window.
    """
    daily = (invoices_df.filter(F.col("customer_id").isNotNull())
                        .groupBy("customer_id", "invoice_date")
                        .agg(F.count(F.lit(1)).alias("_n"), F.sum("payable").alias("_s")))
    w = (Window.partitionBy("customer_id").orderBy("invoice_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.sum("_n").over(w)
    s = F.sum("_s").over(w)
    return daily.select("customer_id", "invoice_date", n.cast("bigint").alias("invoices_to_date"),
                        mean_money(s, n).alias("avg_ticket"))


def run_customer_avg_ticket(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's mean invoice payable to date, at every date it was invoiced."""
    return average_ticket(invoices(Tables(spark, root)))


AVG_TICKET_SQL = f"""
WITH {INVOICES_CTE},
d AS (SELECT customer_id, invoice_date, count(*) AS n, sum(payable) AS s
      FROM inv WHERE customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT customer_id, invoice_date,
             sum(n) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS n,
             CAST(sum(s) OVER (PARTITION BY customer_id ORDER BY invoice_date) * 100 AS HUGEINT) AS cents
      FROM d)
SELECT customer_id, invoice_date, CAST(n AS BIGINT) AS invoices_to_date,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS DECIMAL(18,2)) AS avg_ticket
FROM r"""


TICKET_BANDS = ((500, "small"), (2000, "medium"), (10000, "large"))


def ticket_size_bands(invoices_df: DataFrame) -> DataFrame:
    """Invoices and payable per year and ticket-size band (first matching upper bound)."""
    return (invoices_df.groupBy(F.year("invoice_date").alias("year"),
                                band("payable", TICKET_BANDS, "key").alias("band"))
                       .agg(F.count(F.lit(1)).alias("invoices"),
                            F.sum("payable").cast("decimal(18,2)").alias("payable")))


def run_ticket_size_bands(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and payable per year and ticket-size band (first matching upper bound)."""
    return ticket_size_bands(invoices(Tables(spark, root)))


TICKET_BANDS_SQL = f"""
WITH {INVOICES_CTE}
SELECT CAST(year(invoice_date) AS INTEGER) AS year,
       CASE WHEN payable < 500 THEN 'small' WHEN payable < 2000 THEN 'medium'
            WHEN payable < 10000 THEN 'large' ELSE 'key' END AS band,
       count(*) AS invoices, CAST(sum(payable) AS DECIMAL(18,2)) AS payable
FROM inv GROUP BY ALL"""


# Days-past-due buckets of open receivables: (upper bound inclusive, label).
AGING_BUCKETS = ((0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90"))
CLOSED_STATUSES = ("paid", "cancelled")


def receivables_aging(waterfall: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Open receivables at ``as_of`` by province and days past due.

    What is open of an invoice are its lines that are neither paid nor cancelled. Its due
    date comes from their payment terms, and its province is their smallest province id.
    """
    status = F.lower(F.trim("invoice_status"))
    inv = invoice_rollup(waterfall.filter(~status.isin(*CLOSED_STATUSES)), extra=[F.min("province_id").alias("province_id")])
    past_due = F.datediff(F.to_date(F.lit(as_of)), F.col("due_date"))
    bucket = None
    for bound, label in AGING_BUCKETS:
        cond = past_due <= bound
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.otherwise("over_90")
    return (inv.filter(F.col("invoice_date") <= F.to_date(F.lit(as_of)))
               .groupBy("province_id", bucket.alias("bucket"))
               .agg(F.count(F.lit(1)).alias("invoices"), F.sum("payable").cast("decimal(18,2)").alias("payable"),
                    F.max(past_due).cast("int").alias("max_days_past_due")))


def run_receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open receivables at ``as_of`` by province and days past due."""
    t = Tables(spark, root)
    return receivables_aging(margin_waterfall(t.invoice_lines, t.products, t.tax_rules))


RECEIVABLES_AGING_SQL = f"""
WITH {WATERFALL_CTE},
o AS (SELECT min(province_id) AS province_id, min(sold_date) AS invoice_date,
             CAST(sum(net) + sum(excise) + sum(vat) AS DECIMAL(18,2)) AS payable,
             DATE '2025-12-31' - CAST(min(sold_date) + CAST(CASE WHEN bool_or(lower(trim(payment_type)) = 'credit')
                                                                  THEN 30 ELSE 0 END AS INTEGER) AS DATE) AS pd
      FROM wf WHERE lower(trim(invoice_status)) NOT IN ('paid', 'cancelled')
      GROUP BY invoice_no HAVING min(sold_date) <= DATE '2025-12-31')
SELECT province_id, CASE WHEN pd <= 0 THEN 'not_due' WHEN pd <= 30 THEN '1-30' WHEN pd <= 60 THEN '31-60'
                         WHEN pd <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
       count(*) AS invoices, CAST(sum(payable) AS DECIMAL(18,2)) AS payable, CAST(max(pd) AS INTEGER) AS max_days_past_due
FROM o GROUP BY ALL"""


# ---------------------------------------------------------------- line checks

def price_deviation(lines: DataFrame, products: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Current lines whose unit price is more than ``tolerance`` away from the list price.

    The comparison is exact in decimals, so lines exactly on a bound are not flagged.
    """
    j = lines_with_products(lines, products, "inner").filter(F.col("unit_price").isNotNull())
    lo = F.col("p_list_price") * dec(1 - tolerance)
    hi = F.col("p_list_price") * dec(1 + tolerance)
    flagged = j.filter((F.col("unit_price") > hi) | (F.col("unit_price") < lo))
    return flagged.select("line_id", "sku", "unit_price",
                          F.col("p_list_price").cast("decimal(18,2)").alias("list_price"),
                          F.try_divide(F.col("unit_price").cast("double"),
                                       F.col("p_list_price").cast("double")).alias("ratio"))


def run_price_deviation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose unit price is more than ``tolerance`` away from the list price."""
    t = Tables(spark, root)
    return price_deviation(t.invoice_lines, t.products)


PRICE_DEVIATION_SQL = f"""
WITH {CURRENT_LINES_CTE}, {PRODUCT_LOOKUP_CTE}
SELECT c.line_id, p.sku_n AS sku, c.unit_price, CAST(p.list_price AS DECIMAL(18,2)) AS list_price,
       CAST(c.unit_price AS DOUBLE) / CAST(p.list_price AS DOUBLE) AS ratio
FROM cur c JOIN prod p ON upper(trim(c.sku)) = p.sku_n
WHERE c.unit_price IS NOT NULL
  AND (c.unit_price > p.list_price * 1.2 OR c.unit_price < p.list_price * 0.8)"""


def delivery_distance(lines: DataFrame, depots: DataFrame) -> DataFrame:
    """Ellipsoidal km from the dispatching centre to each current line's delivery point."""
    cur = current_lines(lines).filter(F.col("delivery_lat").isNotNull() &
                                      F.col("delivery_lon").isNotNull())
    sites = depots.select(F.col("site_id"), F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    j = cur.join(sites, cur["dc_id"] == sites["site_id"], "inner")
    return j.select("line_id", "dc_id",
                    geodesic_km("_slat", "_slon", "delivery_lat", "delivery_lon").alias("km"))


def run_delivery_distance(spark: SparkSession, root: str) -> DataFrame:
    """Ellipsoidal km from the dispatching centre to each current line's delivery point."""
    t = Tables(spark, root)
    return delivery_distance(t.invoice_lines, t.depots)


DELIVERY_DISTANCE_SQL = f"""
WITH {CURRENT_LINES_CTE},
p AS (
  SELECT c.line_id, c.dc_id,
         atan((1 - 1/298.257223563) * tan(radians(d.lat))) AS b1,
         atan((1 - 1/298.257223563) * tan(radians(c.delivery_lat))) AS b2,
         radians(c.delivery_lon) - radians(d.lon) AS dl
  FROM cur c JOIN depots d ON c.dc_id = d.site_id
  WHERE c.delivery_lat IS NOT NULL AND c.delivery_lon IS NOT NULL),
s AS (SELECT *, 2 * asin(sqrt(least(greatest(pow(sin((b2 - b1) / 2), 2)
            + cos(b1) * cos(b2) * pow(sin(dl / 2), 2), 0), 1))) AS sigma FROM p)
SELECT line_id, dc_id,
       CASE WHEN sigma = 0 THEN 0.0 ELSE 6378.137 * (sigma - (1/298.257223563) / 2 * (
         (sigma - sin(sigma)) * pow(sin((b1 + b2) / 2) * cos((b2 - b1) / 2), 2) / pow(cos(sigma / 2), 2)
         + (sigma + sin(sigma)) * pow(cos((b1 + b2) / 2) * sin((b2 - b1) / 2), 2) / pow(sin(sigma / 2), 2)))
       END AS km
FROM s"""
