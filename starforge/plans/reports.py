"""Sales reports over current lines and the margin waterfall.

Each report is a chain of built-in DataFrame operations: filters and projections reach
the Parquet scan, aggregations run partially before their shuffle, and the small
masters (products, provinces, rule rows) are joined by broadcast after the planner's
size check. Global orders (Pareto ranks) use the range-partitioned running total in
``starforge.operators.ranking`` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import delay_micros, iso_weekday, month_start
from starforge.functions.money import money
from starforge.functions.text import classify, norm
from starforge.operators.calendar import date_spine
from starforge.operators.dedup import current_lines
from starforge.operators.joins import spread_lookup
from starforge.operators.ranking import running_totals
from starforge.plans.common import (BASE_YEAR, CALENDAR_END, CALENDAR_START, CURRENT_LINES_CTE,
                                    CURRENT_YEAR, MONTH_FACTORS, PRODUCT_LOOKUP_CTE, channel_of,
                                    dec, lines_with_products, region_of, revenue)
from starforge.plans.sales import WATERFALL_CTE, margin_waterfall
from starforge.session import dataset_output
from starforge.sources.sinks import stage, store
from starforge.sources.tables import Tables

MONEY = "decimal(18,2)"


def _sum_money(c) -> Column:
    return F.sum(c).cast(MONEY)


# ---------------------------------------------------------------- returns and payments

def return_rates(lines: DataFrame) -> DataFrame:
    """Units sold and returned per normalised SKU and year, and the return rate."""
    cur = current_lines(lines)
    q = F.col("quantity")
    agg = (cur.groupBy(norm("sku").alias("sku"), F.year("sold_date").alias("year"))
              .agg(F.sum(F.when(q > 0, q).otherwise(0)).cast("bigint").alias("sold_units"),
                   (-F.sum(F.when(q < 0, q).otherwise(0))).cast("bigint").alias("returned_units")))
    rate = F.when(F.col("sold_units") == 0, F.lit(None)).otherwise(
        F.col("returned_units").cast("double") / F.col("sold_units").cast("double"))
    return agg.withColumn("return_rate", rate)


def run_return_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and returned per normalised SKU and year, and the return rate."""
    return return_rates(Tables(spark, root).invoice_lines)


RETURN_RATE_SQL = f"""
WITH {CURRENT_LINES_CTE},
a AS (SELECT upper(trim(sku)) AS sku, CAST(year(sold_date) AS INTEGER) AS year,
             CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS sold_units,
             CAST(-sum(CASE WHEN quantity < 0 THEN quantity ELSE 0 END) AS BIGINT) AS returned_units
      FROM cur GROUP BY ALL)
SELECT *, CASE WHEN sold_units = 0 THEN NULL ELSE returned_units / sold_units END AS return_rate
FROM a"""


def payment_mix(lines: DataFrame) -> DataFrame:
    """Invoices per year, payment type and method, and their share of the year's invoices."""
    cur = current_lines(lines).select(F.year("sold_date").alias("year"),
                                      F.lower(F.trim("payment_type")).alias("payment_type"),
                                      F.lower(F.trim("payment_method")).alias("payment_method"),
                                      "invoice_no")
    keys = ["year", "payment_type", "payment_method"]
    # Both levels come from one scan; the year's own row then gives its total to the others.
    counts = cur.groupingSets([keys, ["year"]], *keys).agg(
        F.count_distinct("invoice_no").alias("invoices"), F.grouping_id().alias("_level"))
    total = F.max(F.when(F.col("_level") > 0, F.col("invoices"))).over(Window.partitionBy("year"))
    return (counts.withColumn("share", F.col("invoices") / total).filter(F.col("_level") == 0).drop("_level"))


def run_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per year, payment type and method, and their share of the year's invoices."""
    return payment_mix(Tables(spark, root).invoice_lines)


PAYMENT_MIX_SQL = f"""
WITH {CURRENT_LINES_CTE},
k AS (SELECT CAST(year(sold_date) AS INTEGER) AS year, lower(trim(payment_type)) AS payment_type,
             lower(trim(payment_method)) AS payment_method, invoice_no FROM cur),
a AS (SELECT year, payment_type, payment_method, count(DISTINCT invoice_no) AS invoices FROM k GROUP BY ALL),
y AS (SELECT year, count(DISTINCT invoice_no) AS n FROM k GROUP BY ALL)
SELECT a.year, payment_type, payment_method, invoices, invoices / n AS share FROM a JOIN y USING (year)"""


# ---------------------------------------------------------------- Pareto rankings

def pareto(df: DataFrame, key: str, measure: str, cut: float = 0.8) -> DataFrame:
    """Rank rows by ``measure`` descending (ties by ``key``) with the running share of the
    total, and flag the core rows whose running share before them is below ``cut``.

    The running total is range-partitioned, so no single task sees all rows.
    """
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc()]
    m = F.coalesce(F.col(measure), F.lit(0)).cast("decimal(38,2)")
    ranked = running_totals(df, order, {"_run": m, "rank": None}, totals=True)
    before = F.col("_run") - F.coalesce(F.col(measure), F.lit(0))
    total = F.col("_run_total").cast("double")
    return (ranked.withColumn("cum_share", F.try_divide(F.col("_run").cast("double"), total))
                  .withColumn("is_core", F.try_divide(before.cast("double"), total) < F.lit(cut))
                  .withColumnRenamed("rank_total", "entries")
                  .drop("_run", "_run_total"))


def revenue_by(lines: DataFrame, key: str) -> DataFrame:
    cur = current_lines(lines).filter(F.col(key).isNotNull())
    return cur.groupBy(key).agg(_sum_money(revenue()).alias("revenue"))


def run_pareto_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by revenue with their running share of it, flagging the core ones that
    make up the first 80%."""
    ranked = pareto(revenue_by(Tables(spark, root).invoice_lines, "customer_id"), "customer_id",
                    "revenue")
    return ranked.select("customer_id", "rank", "revenue", "cum_share", "is_core")


def run_pareto_routes(spark: SparkSession, root: str) -> DataFrame:
    """Delivery routes ranked by revenue with their running share, the core routes carrying the
    first 80%, and rank / number of routes."""
    by_route = revenue_by(Tables(spark, root).invoice_lines, "route_code")
    ranked = pareto(by_route, "route_code", "revenue")
    return ranked.select("route_code", "rank", "revenue", "cum_share", "is_core",
                         (F.col("rank") / F.col("entries")).alias("route_share"))


def _pareto_sql(key: str, extra: str = "") -> str:
    return f"""
WITH {CURRENT_LINES_CTE},
r AS (SELECT {key}, CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(18,2)) AS revenue
      FROM cur WHERE {key} IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, {key}) AS rank,
             sum(coalesce(revenue, 0)) OVER (ORDER BY revenue DESC NULLS LAST, {key}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(coalesce(revenue, 0)) OVER () AS total, count(*) OVER () AS n FROM r)
SELECT {key}, rank, revenue, CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CAST(run - coalesce(revenue, 0) AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 AS is_core{extra}
FROM k"""


PARETO_CUSTOMERS_SQL = _pareto_sql("customer_id")
PARETO_ROUTES_SQL = _pareto_sql("route_code", ", rank / n AS route_share")


# Class bounds on the running revenue share before a SKU: A while under 80%, B under 95%.
ABC_BOUNDS = ((0.80, "A"), (0.95, "B"))


def abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """ABC classes of SKUs per year by cumulative revenue share (ranked by revenue, ties by
    SKU): a SKU is A while the share of the SKUs before it is under 80%, B under 95%, else C.

    One range-partitioned running total over (year, revenue desc, SKU) serves every year:
    a year's running share is the global running sum minus the sum before the year's
    first SKU, so no year is ever sorted in a single task.
    """
    j = lines_with_products(lines, products, "inner")
    per = j.groupBy(F.year("sold_date").alias("year"), "sku").agg(
        F.coalesce(_sum_money(revenue()), F.lit(0).cast(MONEY)).alias("revenue"))
    order = [F.col("year").asc(), F.col("revenue").desc(), F.col("sku").asc()]
    ranked = running_totals(per, order, {"_run": F.col("revenue").cast("decimal(38,2)"), "_pos": None})
    start = ranked.groupBy(F.col("year").alias("_y")).agg(
        F.min(F.col("_run") - F.col("revenue")).alias("_base"), F.min("_pos").alias("_first"),
        F.sum("revenue").alias("_year_total"))
    j2 = ranked.join(start, ranked["year"] == start["_y"])
    total = F.col("_year_total").cast("double")
    before = (F.col("_run") - F.col("revenue") - F.col("_base")).cast("double")
    share_before = F.try_divide(before, total)
    cls = F.when(share_before < ABC_BOUNDS[0][0], "A").when(share_before < ABC_BOUNDS[1][0], "B").otherwise("C")
    return j2.select("year", "sku", (F.col("_pos") - F.col("_first") + 1).alias("rank"), "revenue",
                     F.try_divide((F.col("_run") - F.col("_base")).cast("double"), total).alias("cum_share"),
                     cls.alias("abc_class"))


def run_product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes of SKUs per year by cumulative revenue share (ranked by revenue, ties by
    SKU): a SKU is A while the share of the SKUs before it is under 80%, B under 95%, else C."""
    t = Tables(spark, root)
    return abc_classes(t.invoice_lines, t.products)


PRODUCT_ABC_SQL = f"""
WITH {CURRENT_LINES_CTE}, {PRODUCT_LOOKUP_CTE},
r AS (SELECT CAST(year(c.sold_date) AS INTEGER) AS year, p.sku_n AS sku,
             coalesce(CAST(sum(CAST(c.quantity AS DECIMAL(10,0)) * c.unit_price) AS DECIMAL(18,2)), 0) AS revenue
      FROM cur c JOIN prod p ON upper(trim(c.sku)) = p.sku_n GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, sku) AS rank,
             sum(revenue) OVER (PARTITION BY year ORDER BY revenue DESC, sku
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(revenue) OVER (PARTITION BY year) AS total FROM r)
SELECT year, sku, rank, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN total = 0 THEN NULL ELSE CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total = 0 THEN 'C'
            WHEN CAST(run - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(run - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM k"""


def route_weekday_load(lines: DataFrame) -> DataFrame:
    """Per delivery route and ISO weekday: lines, invoices, distinct customers, units and
    revenue of current lines, and the weekday's share of the route's lines, for planning
    visit days. Lines without a route are left out."""
    cur = current_lines(lines).filter(F.col("route_code").isNotNull())
    per = cur.groupBy("route_code", iso_weekday("sold_date").alias("iso_weekday")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"), F.sum("quantity").cast("bigint").alias("units"),
        _sum_money(revenue()).alias("revenue"))
    tot = per.groupBy(F.col("route_code").alias("_r")).agg(F.sum("lines").alias("_route_lines"))
    return (per.join(tot, per["route_code"] == tot["_r"])
               .withColumn("line_share", F.col("lines") / F.col("_route_lines"))
               .drop("_r", "_route_lines"))


def run_route_weekday_load(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery route and ISO weekday: lines, invoices, distinct customers, units and
    revenue of current lines, and the weekday's share of the route's lines, for planning
    visit days. Lines without a route are left out."""
    return route_weekday_load(Tables(spark, root).invoice_lines)


ROUTE_WEEKDAY_LOAD_SQL = f"""
WITH {CURRENT_LINES_CTE},
per AS (SELECT route_code, CAST(isodow(sold_date) AS INTEGER) AS iso_weekday, count(*) AS lines,
               count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
               CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(18,2)) AS revenue
        FROM cur WHERE route_code IS NOT NULL GROUP BY ALL)
SELECT *, lines / sum(lines) OVER (PARTITION BY route_code) AS line_share FROM per"""


# ---------------------------------------------------------------- plan totals

def plan_totals(lines: DataFrame, lines_per_invoice: int = 3, net_ratio: str = "0.95") -> DataFrame:
    """Per year and overall (null year): units, lines, distinct invoices, revenue, and the
    planning estimates invoices = lines / 3 and net = 0.95 x revenue (half up).

    ``rollup`` computes the total row's distinct invoices over all lines, not as a sum.
    """
    cur = current_lines(lines)
    agg = (cur.rollup(F.year("sold_date").alias("year"))
              .agg(F.sum("quantity").cast("bigint").alias("units"),
                   F.count(F.lit(1)).alias("lines"),
                   F.count_distinct("invoice_no").alias("invoices"),
                   _sum_money(revenue()).alias("revenue")))
    half = lines_per_invoice // 2
    est_inv = F.floor((F.col("lines") * 2 + lines_per_invoice) / (2 * lines_per_invoice)) \
        if lines_per_invoice % 2 else F.floor((F.col("lines") + half) / lines_per_invoice)
    return agg.select("year", "units", "lines", "invoices", "revenue",
                      est_inv.cast("bigint").alias("est_invoices"),
                      money(F.col("revenue") * dec(net_ratio)).alias("est_net"))


def run_annual_plan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per year and overall (null year): units, lines, distinct invoices, revenue, and the
    planning estimates invoices = lines / 3 and net = 0.95 x revenue (half up)."""
    return plan_totals(Tables(spark, root).invoice_lines)


ANNUAL_PLAN_SQL = f"""
WITH {CURRENT_LINES_CTE},
a AS (SELECT CAST(year(sold_date) AS INTEGER) AS year, CAST(sum(quantity) AS BIGINT) AS units,
             count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
             CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(18,2)) AS revenue
      FROM cur GROUP BY ROLLUP (year(sold_date)))
SELECT year, units, lines, invoices, revenue, CAST((lines * 2 + 3) // 6 AS BIGINT) AS est_invoices,
       CAST(round(revenue * 0.95, 2) AS DECIMAL(18,2)) AS est_net FROM a"""


# ---------------------------------------------------------------- arrivals and notes

def late_arrivals(lines: DataFrame) -> DataFrame:
    """Arrivals (distinct rows) per sales month by delay band, with the worst delay in hours.

    Rows equal in (line_id, loaded_at) are copies of one arrival, so arrivals are taken
    distinct on that key over only the columns the report needs; the scan reads four
    columns instead of whole rows with their free-text notes.
    """
    day = 86_400_000_000
    d = delay_micros("sold_at", "loaded_at")
    arrivals = (lines.select("line_id", "loaded_at", "sold_at", "sold_date")
                     .dropDuplicates(["line_id", "loaded_at"]))
    arr = arrivals.select(month_start("sold_date").alias("sales_month"), d.alias("_d"))
    x = F.col("_d")
    return (arr.groupBy("sales_month")
               .agg(F.count(F.lit(1)).alias("arrivals"),
                    F.count_if(x <= day).alias("within_1d"),
                    F.count_if((x > day) & (x <= 7 * day)).alias("d1_7"),
                    F.count_if((x > 7 * day) & (x <= 30 * day)).alias("d7_30"),
                    F.count_if(x > 30 * day).alias("over_30d"),
                    F.max(x).alias("_max"))
               .withColumn("max_delay_hours",
                           F.round(F.col("_max").cast("decimal(20,0)") / dec(3_600_000_000), 2)
                           .cast("double"))
               .drop("_max"))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals (distinct rows) per sales month by delay band, with the worst delay in hours."""
    return late_arrivals(Tables(spark, root).invoice_lines)


LATE_ARRIVAL_SQL = """
WITH a AS (SELECT DISTINCT * FROM invoice_lines),
d AS (SELECT date_trunc('month', sold_date)::DATE AS sales_month,
             date_diff('microsecond', sold_at, loaded_at) AS x FROM a)
SELECT sales_month, count(*) AS arrivals,
       count(*) FILTER (WHERE x <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE x > 86400000000 AND x <= 7 * 86400000000) AS d1_7,
       count(*) FILTER (WHERE x > 7 * 86400000000 AND x <= 30 * 86400000000) AS d7_30,
       count(*) FILTER (WHERE x > 30 * 86400000000) AS over_30d,
       CAST(round(CAST(max(x) AS DECIMAL(20,0)) / 3600000000, 2) AS DOUBLE) AS max_delay_hours
FROM d GROUP BY ALL"""

# Service-issue keyword groups, in priority order; matched case-insensitively as substrings.
ISSUE_GROUPS = (
    ("return", ("devoluci", "devuelto")),
    ("shortage", ("faltó", "falta", "incomplet")),
    ("damage", ("dañad", "roto")),
    ("urgent", ("urgente",)),
)


def service_issues(lines: DataFrame, groups=ISSUE_GROUPS) -> DataFrame:
    """Current lines whose note reports a service issue, labelled by the first matching group."""
    cur = current_lines(lines).filter(F.col("note").isNotNull())
    labelled = cur.withColumn("issue", classify("note", groups, None, ignore_case=True))
    return labelled.filter(F.col("issue").isNotNull()).select("line_id", "sold_date", "customer_id",
                                                              "issue")


def run_service_issue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines whose note reports a service issue, labelled by the first matching group."""
    return service_issues(Tables(spark, root).invoice_lines)


SERVICE_ISSUES_SQL = f"""
WITH {CURRENT_LINES_CTE},
l AS (SELECT line_id, sold_date, customer_id,
        CASE WHEN contains(lower(note), 'devoluci') OR contains(lower(note), 'devuelto') THEN 'return'
             WHEN contains(lower(note), 'faltó') OR contains(lower(note), 'falta')
               OR contains(lower(note), 'incomplet') THEN 'shortage'
             WHEN contains(lower(note), 'dañad') OR contains(lower(note), 'roto') THEN 'damage'
             WHEN contains(lower(note), 'urgente') THEN 'urgent' END AS issue
      FROM cur WHERE note IS NOT NULL)
SELECT * FROM l WHERE issue IS NOT NULL"""


# ---------------------------------------------------------------- scorecards

def waterfall_with_channel(t: Tables) -> DataFrame:
    wf = margin_waterfall(t.invoice_lines, t.products, t.tax_rules)
    j = spread_lookup(wf, channel_of(t.customers, t.rule_values), "customer_id", "line_id")
    return j.withColumn("channel", F.coalesce("channel", F.lit("UNMATCHED")))


def with_region(df: DataFrame, provinces: DataFrame, upper: bool = True) -> DataFrame:
    reg = region_of(provinces, upper)
    j = df.join(reg, df["province_id"] == reg["_pid"], "left").drop("_pid")
    return j.withColumn("region", F.coalesce("region", F.lit("UNKNOWN")))


def monthly_kpis(wf: DataFrame) -> DataFrame:
    """Lines, invoices, units, gross, net, margin and margin % per month, channel, province."""
    agg = (wf.groupBy(month_start("sold_date").alias("month"), "channel", "province_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
                  F.sum("quantity").cast("bigint").alias("units"), _sum_money("gross").alias("gross"),
                  _sum_money("net").alias("net"), _sum_money("margin").alias("margin")))
    pct = F.when(F.col("net") == 0, F.lit(None)).otherwise(
        F.col("margin").cast("double") / F.col("net").cast("double"))
    return agg.withColumn("margin_pct", pct)


def run_monthly_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Lines, invoices, units, gross, net, margin and margin % per month, channel, province."""
    return monthly_kpis(waterfall_with_channel(Tables(spark, root)))


WATERFALL_CHANNEL_CTE = f"""{WATERFALL_CTE},
ccur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
           ORDER BY updated_at DESC) AS rn FROM customers) WHERE rn = 1),
chm AS (SELECT DISTINCT trim(member) AS member, lower(trim(member)) AS k FROM rule_values
        WHERE rule = 'channel'),
cch AS (SELECT ccur.customer_id, chm.member AS channel FROM ccur
        LEFT JOIN chm ON lower(trim(ccur.channel)) = chm.k),
wfc AS (SELECT wf.*, coalesce(cch.channel, 'UNMATCHED') AS channel FROM wf
        LEFT JOIN cch ON wf.customer_id = cch.customer_id)"""

MONTHLY_KPIS_SQL = f"""
WITH {WATERFALL_CHANNEL_CTE},
a AS (SELECT date_trunc('month', sold_date)::DATE AS month, channel, province_id, count(*) AS lines,
             count(DISTINCT invoice_no) AS invoices, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(gross) AS DECIMAL(18,2)) AS gross, CAST(sum(net) AS DECIMAL(18,2)) AS net,
             CAST(sum(margin) AS DECIMAL(18,2)) AS margin FROM wfc GROUP BY ALL)
SELECT *, CASE WHEN net = 0 THEN NULL ELSE CAST(margin AS DOUBLE) / CAST(net AS DOUBLE) END AS margin_pct
FROM a"""


def rollup_region_channel(wf: DataFrame) -> DataFrame:
    """Net and units by (year, region, channel) with subtotals per (year, region), per year
    and a grand total; ``level`` is the number of grouped columns."""
    agg = (wf.rollup(F.year("sold_date").alias("year"), "region", "channel")
             .agg(F.sum("quantity").cast("bigint").alias("units"), _sum_money("net").alias("net"),
                  F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
              .when(F.col("_gid") == 3, 1).otherwise(0))
    return agg.select(level.cast("int").alias("level"), "year", "region", "channel", "units", "net")


def run_sales_rollup_region_channel(spark: SparkSession, root: str) -> DataFrame:
    """Net and units by (year, region, channel) with subtotals per (year, region), per year and
    a grand total; ``level`` is the number of grouped columns."""
    t = Tables(spark, root)
    return rollup_region_channel(with_region(waterfall_with_channel(t), t.provinces))


SALES_ROLLUP_SQL = f"""
WITH {WATERFALL_CHANNEL_CTE},
x AS (SELECT wfc.*, coalesce(upper(trim(p.region)), 'UNKNOWN') AS region FROM wfc
      LEFT JOIN provinces p ON wfc.province_id = p.province_id)
SELECT CAST(3 - grouping(year(sold_date)) - grouping(region) - grouping(channel) AS INTEGER) AS level,
       CAST(year(sold_date) AS INTEGER) AS year, region, channel,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net) AS DECIMAL(18,2)) AS net
FROM x GROUP BY ROLLUP (year(sold_date), region, channel)"""


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Revenue per province and year, the previous year's revenue and the growth rate."""
    cur = current_lines(lines)
    rev = cur.groupBy("province_id", F.year("sold_date").alias("year")).agg(
        _sum_money(revenue()).alias("revenue"))
    prev = rev.select(F.col("province_id").alias("_p"), (F.col("year") + 1).alias("_y"),
                      F.col("revenue").alias("prev_revenue"))
    j = rev.join(prev, (rev["province_id"] == prev["_p"]) & (rev["year"] == prev["_y"]), "left")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)) \
        .otherwise(F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return j.select("province_id", "year", "revenue", "prev_revenue", growth.alias("growth"))


def run_yoy_growth_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per province and year, the previous year's revenue and the growth rate."""
    return yoy_growth(Tables(spark, root).invoice_lines)


YOY_GROWTH_SQL = f"""
WITH {CURRENT_LINES_CTE},
r AS (SELECT province_id, CAST(year(sold_date) AS INTEGER) AS year,
             CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(18,2)) AS revenue
      FROM cur GROUP BY ALL)
SELECT r.province_id, r.year, r.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(r.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM r LEFT JOIN r p ON r.province_id = p.province_id AND r.year = p.year + 1"""


def volume_margin_trap(wf: DataFrame, base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Regions whose units grew while margin fell from ``base`` to ``current``."""
    y = F.year("sold_date")
    x = wf.filter(y.isin(base, current))

    def s(c, yr):
        return F.sum(F.when(y == yr, F.col(c)))

    agg = (x.groupBy("region")
            .agg(F.coalesce(s("quantity", base), F.lit(0)).cast("bigint").alias("units_base"),
                 F.coalesce(s("quantity", current), F.lit(0)).cast("bigint").alias("units_current"),
                 F.coalesce(s("margin", base), F.lit(0)).cast(MONEY).alias("margin_base"),
                 F.coalesce(s("margin", current), F.lit(0)).cast(MONEY).alias("margin_current")))

    def growth(a, b):
        return F.when(F.col(b) == 0, F.lit(None)).otherwise(
            F.col(a).cast("double") / F.col(b).cast("double") - 1)

    agg = (agg.withColumn("units_growth", growth("units_current", "units_base"))
              .withColumn("margin_growth", growth("margin_current", "margin_base")))
    trap = F.coalesce((F.col("units_growth") > 0) & (F.col("margin_growth") < 0), F.lit(False))
    return agg.withColumn("trap", trap)


def run_volume_margin_trap(spark: SparkSession, root: str) -> DataFrame:
    """Regions whose units grew while margin fell from ``base`` to ``current``."""
    t = Tables(spark, root)
    wf = margin_waterfall(t.invoice_lines, t.products, t.tax_rules)
    return volume_margin_trap(with_region(wf, t.provinces))


VOLUME_MARGIN_TRAP_SQL = f"""
WITH {WATERFALL_CTE},
x AS (SELECT wf.*, coalesce(upper(trim(p.region)), 'UNKNOWN') AS region,
             year(sold_date) AS y FROM wf LEFT JOIN provinces p ON wf.province_id = p.province_id
      WHERE year(sold_date) IN (2024, 2025)),
a AS (SELECT region,
        CAST(coalesce(sum(quantity) FILTER (WHERE y = 2024), 0) AS BIGINT) AS units_base,
        CAST(coalesce(sum(quantity) FILTER (WHERE y = 2025), 0) AS BIGINT) AS units_current,
        CAST(coalesce(sum(margin) FILTER (WHERE y = 2024), 0) AS DECIMAL(18,2)) AS margin_base,
        CAST(coalesce(sum(margin) FILTER (WHERE y = 2025), 0) AS DECIMAL(18,2)) AS margin_current
      FROM x GROUP BY region),
g AS (SELECT *,
        CASE WHEN units_base = 0 THEN NULL ELSE units_current / units_base - 1 END AS units_growth,
        CASE WHEN margin_base = 0 THEN NULL
             ELSE CAST(margin_current AS DOUBLE) / CAST(margin_base AS DOUBLE) - 1 END AS margin_growth
      FROM a)
SELECT *, coalesce(units_growth > 0 AND margin_growth < 0, false) AS trap FROM g"""


# ---------------------------------------------------------------- promotions and calendar

def promotion_uplift(lines: DataFrame, none_code: str = "PROM-000") -> DataFrame:
    """Per promotion: lines on SKUs that also sell without promotion, and the uplift of
    units per line against those SKUs' unpromoted mean."""
    cur = current_lines(lines).filter(F.col("quantity") > 0)
    x = cur.select(norm("sku").alias("sku"),
                   F.coalesce(F.trim("promo_id"), F.lit(none_code)).alias("promo"), "quantity")
    per = x.groupBy("sku", "promo").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("quantity").alias("q"))
    base = per.filter(F.col("promo") == none_code).select(
        "sku", (F.col("q") / F.col("n")).alias("base_avg"))
    promos = per.filter(F.col("promo") != none_code)
    joined = promos.join(base, "sku", "left")
    ok = F.col("base_avg").isNotNull()
    agg = joined.groupBy("promo").agg(
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("bigint").alias("lines"),
        F.sum(F.when(ok, F.col("q"))).alias("_q"),
        F.sum(F.when(ok, F.col("n") * F.col("base_avg"))).alias("_b"))
    uplift = F.when(F.col("_b").isNull() | (F.col("_b") == 0), F.lit(None)).otherwise(
        F.col("_q") / F.col("_b") - 1)
    return agg.select(F.col("promo").alias("promo_id"), "lines", uplift.alias("uplift"))


def run_promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion: lines on SKUs that also sell without promotion, and the uplift of units
    per line against those SKUs' unpromoted mean."""
    return promotion_uplift(Tables(spark, root).invoice_lines)


PROMOTION_UPLIFT_SQL = f"""
WITH {CURRENT_LINES_CTE},
x AS (SELECT upper(trim(sku)) AS sku, coalesce(trim(promo_id), 'PROM-000') AS promo, quantity
      FROM cur WHERE quantity > 0),
per AS (SELECT sku, promo, count(*) AS n, sum(quantity) AS q FROM x GROUP BY ALL),
base AS (SELECT sku, q / n AS base_avg FROM per WHERE promo = 'PROM-000'),
j AS (SELECT p.*, b.base_avg FROM per p LEFT JOIN base b USING (sku) WHERE p.promo <> 'PROM-000'),
a AS (SELECT promo AS promo_id,
             CAST(coalesce(sum(n) FILTER (WHERE base_avg IS NOT NULL), 0) AS BIGINT) AS lines,
             sum(q) FILTER (WHERE base_avg IS NOT NULL) AS qq,
             sum(n * base_avg) FILTER (WHERE base_avg IS NOT NULL) AS bb FROM j GROUP BY promo)
SELECT promo_id, lines, CASE WHEN bb IS NULL OR bb = 0 THEN NULL ELSE qq / bb - 1 END AS uplift FROM a"""


def holiday_lift(lines: DataFrame, holidays: DataFrame, start: str = CALENDAR_START,
                 end: str = CALENDAR_END) -> DataFrame:
    """Mean daily revenue on holidays, days next to holidays and ordinary days, per year,
    and the lift over ordinary days. Days without lines count with revenue 0."""
    spark = lines.sparkSession
    cur = current_lines(lines)
    daily = cur.groupBy("sold_date").agg(F.sum(revenue()).alias("_rev"))
    hol = holidays.select(F.col("holiday_date").alias("_h")).distinct()
    days = date_spine(spark, start, end, "date")
    near = (hol.select(F.date_add("_h", 1).alias("_n"))
               .union(hol.select(F.date_sub("_h", 1).alias("_n"))).distinct())
    d = (days.join(hol, days["date"] == hol["_h"], "left")
             .join(near, days["date"] == near["_n"], "left")
             .join(daily, days["date"] == daily["sold_date"], "left"))
    kind = (F.when(F.col("_h").isNotNull(), "holiday").when(F.col("_n").isNotNull(), "adjacent")
             .otherwise("ordinary"))
    per = (d.select(F.year("date").alias("year"), kind.alias("kind"),
                    F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(38,2)").alias("_rev"))
            .groupBy("year", "kind")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("_rev").alias("_sum")))
    per = per.withColumn("avg_revenue", F.col("_sum").cast("double") / F.col("days"))
    ordinary = per.filter(F.col("kind") == "ordinary").select(
        F.col("year").alias("_y"), F.col("avg_revenue").alias("_ord"))
    return (per.join(ordinary, per["year"] == ordinary["_y"], "left")
               .select("year", "kind", "days", "avg_revenue",
                       F.try_divide(F.col("avg_revenue"), F.col("_ord")).alias("_r"))
               .withColumn("lift", F.col("_r") - 1).drop("_r"))


def run_holiday_sales_lift(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily revenue on holidays, days next to holidays and ordinary days, per year, and
    the lift over ordinary days. Days without lines count with revenue 0."""
    t = Tables(spark, root)
    return holiday_lift(t.invoice_lines, t.holidays)


HOLIDAY_LIFT_SQL = f"""
WITH {CURRENT_LINES_CTE},
daily AS (SELECT sold_date, sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS rev FROM cur GROUP BY ALL),
hol AS (SELECT DISTINCT holiday_date AS h FROM holidays),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
k AS (SELECT d.date, CASE WHEN d.date IN (SELECT h FROM hol) THEN 'holiday'
                          WHEN d.date - 1 IN (SELECT h FROM hol) OR d.date + 1 IN (SELECT h FROM hol)
                            THEN 'adjacent' ELSE 'ordinary' END AS kind,
             coalesce(daily.rev, 0) AS rev
      FROM days d LEFT JOIN daily ON d.date = daily.sold_date),
p AS (SELECT CAST(year(date) AS INTEGER) AS year, kind, count(*) AS days,
             CAST(sum(rev) AS DOUBLE) / count(*) AS avg_revenue FROM k GROUP BY ALL)
SELECT p.year, p.kind, p.days, p.avg_revenue, p.avg_revenue / o.avg_revenue - 1 AS lift
FROM p LEFT JOIN p o ON o.year = p.year AND o.kind = 'ordinary'"""


def seasonality_index(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category and calendar month over all years, as an index on the monthly mean."""
    j = lines_with_products(lines, products, "inner")
    per = j.groupBy(F.trim("p_category").alias("category"), F.month("sold_date").alias("month")) \
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    tot = per.groupBy(F.col("category").alias("_c")).agg(F.sum("units").alias("_tot"))
    return (per.join(tot, per["category"] == tot["_c"])
               .withColumn("index", F.try_divide(F.col("units").cast("double"),
                                                 F.col("_tot").cast("double") / 12))
               .drop("_c", "_tot"))


def run_seasonality_index_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units per category and calendar month over all years, as an index on the monthly mean."""
    t = Tables(spark, root)
    return seasonality_index(t.invoice_lines, t.products)


SEASONALITY_INDEX_SQL = f"""
WITH {CURRENT_LINES_CTE}, {PRODUCT_LOOKUP_CTE},
per AS (SELECT trim(p.category) AS category, CAST(month(c.sold_date) AS INTEGER) AS month,
               CAST(sum(c.quantity) AS BIGINT) AS units
        FROM cur c JOIN prod p ON upper(trim(c.sku)) = p.sku_n GROUP BY ALL)
SELECT category, month, units,
       CASE WHEN sum(units) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE units / (CAST(sum(units) OVER (PARTITION BY category) AS DOUBLE) / 12) END AS index
FROM per"""


def weekday_profile(lines: DataFrame) -> DataFrame:
    """Lines, revenue and revenue share per year and ISO weekday."""
    cur = current_lines(lines)
    per = cur.groupBy(F.year("sold_date").alias("year"), iso_weekday("sold_date").alias("iso_weekday")) \
        .agg(F.count(F.lit(1)).alias("lines"), _sum_money(revenue()).alias("revenue"))
    tot = per.groupBy(F.col("year").alias("_y")).agg(F.sum("revenue").alias("_tot"))
    return (per.join(tot, per["year"] == tot["_y"])
               .withColumn("revenue_share", F.try_divide(F.col("revenue").cast("double"),
                                                         F.col("_tot").cast("double")))
               .drop("_y", "_tot"))


def run_weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines, revenue and revenue share per year and ISO weekday."""
    return weekday_profile(Tables(spark, root).invoice_lines)


WEEKDAY_PROFILE_SQL = f"""
WITH {CURRENT_LINES_CTE},
per AS (SELECT CAST(year(sold_date) AS INTEGER) AS year, CAST(isodow(sold_date) AS INTEGER) AS iso_weekday,
               count(*) AS lines,
               CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(18,2)) AS revenue
        FROM cur GROUP BY ALL)
SELECT *, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) AS revenue_share
FROM per"""


def sales_per_capita(lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Revenue per inhabitant and per km2 for each province and year."""
    cur = current_lines(lines)
    per = cur.groupBy("province_id", F.year("sold_date").alias("year")).agg(
        _sum_money(revenue()).alias("revenue"))
    p = provinces.select(F.col("province_id").alias("_p"), "population", "area_km2")
    j = per.join(p, per["province_id"] == p["_p"], "inner")
    per_km2 = F.when(F.col("area_km2").isNull() | (F.col("area_km2") == 0), F.lit(None)).otherwise(
        F.col("revenue").cast("double") / F.col("area_km2"))
    return j.select("province_id", "year", "revenue",
                    F.try_divide(F.col("revenue").cast("double"), F.col("population")).alias("per_capita"),
                    per_km2.alias("per_km2"))


def run_province_sales_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per inhabitant and per km2 for each province and year."""
    t = Tables(spark, root)
    return sales_per_capita(t.invoice_lines, t.provinces)


PER_CAPITA_SQL = f"""
WITH {CURRENT_LINES_CTE},
per AS (SELECT province_id, CAST(year(sold_date) AS INTEGER) AS year,
               CAST(sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(18,2)) AS revenue
        FROM cur GROUP BY ALL)
SELECT per.province_id, year, revenue, CAST(revenue AS DOUBLE) / population AS per_capita,
       CASE WHEN area_km2 IS NULL OR area_km2 = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / area_km2 END
         AS per_km2
FROM per JOIN provinces p ON per.province_id = p.province_id"""


# ---------------------------------------------------------------- projection and mix

# Growth per planning scenario.
SCENARIOS = (("pesimista", -0.05), ("base", 0.0), ("optimista", 0.05))


def projection(lines: DataFrame, base_year: int = CURRENT_YEAR,
               factors=MONTH_FACTORS, scenarios=SCENARIOS) -> DataFrame:
    """Next year's monthly units and value per SKU and province under growth scenarios:
    the base year's monthly mean x month factor x (1 + growth).

    SKUs that the catalogue doesn't know are projected like any other. The 36 (scenario, month) combinations are generated per row with ``inline`` over a
    literal array, so no join is needed to fan them out.
    """
    j = current_lines(lines).filter(F.year("sold_date") == base_year)
    base = j.groupBy(norm("sku").alias("sku"), "province_id").agg(
        (F.sum("quantity") / F.lit(12.0)).alias("_bu"),
        (F.sum(revenue()).cast("double") / F.lit(12.0)).alias("_bv"))
    combos = F.array(*[F.struct(F.lit(name).alias("scenario"), F.lit(g).alias("_g"),
                                F.lit(m + 1).alias("month"), F.lit(f).alias("_f"))
                       for name, g in scenarios for m, f in enumerate(factors)])
    x = base.select("sku", "province_id", "_bu", "_bv", F.inline(combos))
    return x.select("scenario", F.lit(base_year + 1).alias("year"), "month", "sku", "province_id",
                    (F.col("_bu") * F.col("_f") * (F.lit(1.0) + F.col("_g"))).alias("units"),
                    (F.col("_bv") * F.col("_f") * (F.lit(1.0) + F.col("_g"))).alias("value"))


def run_sales_projection(spark: SparkSession, root: str) -> DataFrame:
    """Next year's monthly units and value per SKU and province under growth scenarios: the base
    year's monthly mean x month factor x (1 + growth)."""
    t = Tables(spark, root)
    return projection(t.invoice_lines)


SALES_PROJECTION_SQL = f"""
WITH {CURRENT_LINES_CTE},
b AS (SELECT upper(trim(c.sku)) AS sku, c.province_id, sum(c.quantity) / 12.0 AS bu,
             CAST(sum(CAST(c.quantity AS DECIMAL(10,0)) * c.unit_price) AS DOUBLE) / 12.0 AS bv
      FROM cur c WHERE year(c.sold_date) = 2025 GROUP BY ALL),
s AS (SELECT * FROM (VALUES ('pesimista', -0.05), ('base', 0.0), ('optimista', 0.05)) s(scenario, g)),
m AS (SELECT * FROM (VALUES (1, 0.95), (2, 0.90), (3, 1.00), (4, 1.05), (5, 1.00), (6, 1.15),
                            (7, 1.25), (8, 1.20), (9, 0.95), (10, 1.00), (11, 1.10), (12, 1.40)) m(month, f))
SELECT scenario, 2026 AS year, month, sku, province_id,
       bu * f::DOUBLE * (1.0 + g::DOUBLE) AS units, bv * f::DOUBLE * (1.0 + g::DOUBLE) AS value
FROM b, s, m"""


def mix_variance(wf: DataFrame, base: int = BASE_YEAR, current: int = CURRENT_YEAR) -> DataFrame:
    """Split each region's margin change between two years into volume, mix and rate effects.

    Per region and SKU: units q and margin m per period; SKUs with q <= 0 are absent
    (q = 0, rate 0). volume = dQ x sum(s0 r0), mix = Q1 x sum((s1 - s0) r0),
    rate = Q1 x sum(s1 (r1 - r0)); the three add up to the margin change.
    """
    y = F.year("sold_date")
    x = wf.filter(F.col("margin").isNotNull() & y.isin(base, current))
    per = x.groupBy("region", "sku").agg(
        F.sum(F.when(y == base, F.col("quantity")).otherwise(0)).alias("q0"),
        F.sum(F.when(y == current, F.col("quantity")).otherwise(0)).alias("q1"),
        F.sum(F.when(y == base, F.col("margin")).otherwise(0)).cast("double").alias("m0"),
        F.sum(F.when(y == current, F.col("margin")).otherwise(0)).cast("double").alias("m1"))
    per = per.select(
        "region", "sku",
        F.when(F.col("q0") > 0, F.col("q0")).otherwise(0).cast("double").alias("q0"),
        F.when(F.col("q1") > 0, F.col("q1")).otherwise(0).cast("double").alias("q1"),
        F.when(F.col("q0") > 0, F.col("m0")).otherwise(0.0).alias("m0"),
        F.when(F.col("q1") > 0, F.col("m1")).otherwise(0.0).alias("m1"))
    per = (per.withColumn("r0", F.when(F.col("q0") > 0, F.col("m0") / F.col("q0")).otherwise(0.0))
              .withColumn("r1", F.when(F.col("q1") > 0, F.col("m1") / F.col("q1")).otherwise(0.0)))
    tot = per.groupBy(F.col("region").alias("_r")).agg(F.sum("q0").alias("tot0"), F.sum("q1").alias("tot1"))
    j = per.join(tot, per["region"] == tot["_r"])
    s0 = F.when(F.col("tot0") > 0, F.col("q0") / F.col("tot0")).otherwise(0.0)
    s1 = F.when(F.col("tot1") > 0, F.col("q1") / F.col("tot1")).otherwise(0.0)
    agg = j.groupBy("region").agg(
        F.sum("m0").alias("margin_base"), F.sum("m1").alias("margin_current"),
        F.first("tot0").alias("tot0"), F.first("tot1").alias("tot1"),
        F.sum(s0 * F.col("r0")).alias("_s0r0"), F.sum((s1 - s0) * F.col("r0")).alias("_mix"),
        F.sum(s1 * (F.col("r1") - F.col("r0"))).alias("_rate"))
    return agg.select("region", "margin_base", "margin_current",
                      ((F.col("tot1") - F.col("tot0")) * F.col("_s0r0")).alias("volume_effect"),
                      (F.col("tot1") * F.col("_mix")).alias("mix_effect"),
                      (F.col("tot1") * F.col("_rate")).alias("rate_effect"))


def run_sales_mix_variance(spark: SparkSession, root: str) -> DataFrame:
    """Split each region's margin change between two years into volume, mix and rate effects."""
    t = Tables(spark, root)
    wf = margin_waterfall(t.invoice_lines, t.products, t.tax_rules)
    return mix_variance(with_region(wf, t.provinces, upper=False))


SALES_MIX_VARIANCE_SQL = f"""
WITH {WATERFALL_CTE},
x AS (SELECT wf.*, coalesce(trim(p.region), 'UNKNOWN') AS region, year(sold_date) AS y
      FROM wf LEFT JOIN provinces p ON wf.province_id = p.province_id
      WHERE margin IS NOT NULL AND year(sold_date) IN (2024, 2025)),
a AS (SELECT region, sku, sum(CASE WHEN y = 2024 THEN quantity ELSE 0 END) AS q0,
             sum(CASE WHEN y = 2025 THEN quantity ELSE 0 END) AS q1,
             CAST(sum(CASE WHEN y = 2024 THEN margin ELSE 0 END) AS DOUBLE) AS m0,
             CAST(sum(CASE WHEN y = 2025 THEN margin ELSE 0 END) AS DOUBLE) AS m1 FROM x GROUP BY ALL),
b AS (SELECT region, sku,
             CAST(CASE WHEN q0 > 0 THEN q0 ELSE 0 END AS DOUBLE) AS q0,
             CAST(CASE WHEN q1 > 0 THEN q1 ELSE 0 END AS DOUBLE) AS q1,
             CASE WHEN q0 > 0 THEN m0 ELSE 0 END AS m0, CASE WHEN q1 > 0 THEN m1 ELSE 0 END AS m1 FROM a),
c AS (SELECT *, CASE WHEN q0 > 0 THEN m0 / q0 ELSE 0 END AS r0, CASE WHEN q1 > 0 THEN m1 / q1 ELSE 0 END AS r1,
             sum(q0) OVER (PARTITION BY region) AS QQ0, sum(q1) OVER (PARTITION BY region) AS QQ1 FROM b),
d AS (SELECT *, CASE WHEN QQ0 > 0 THEN q0 / QQ0 ELSE 0 END AS s0,
             CASE WHEN QQ1 > 0 THEN q1 / QQ1 ELSE 0 END AS s1 FROM c)
SELECT region, sum(m0) AS margin_base, sum(m1) AS margin_current,
       (any_value(QQ1) - any_value(QQ0)) * sum(s0 * r0) AS volume_effect,
       any_value(QQ1) * sum((s1 - s0) * r0) AS mix_effect,
       any_value(QQ1) * sum(s1 * (r1 - r0)) AS rate_effect
FROM d GROUP BY region"""


# ---------------------------------------------------------------- orphans

def orphan_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines flagged for a customer id or SKU missing from the masters.

    Adds ``missing`` = customer, sku, both, or null for matched lines.
    """
    cur = current_lines(lines)
    cids = customers.select("customer_id").distinct().withColumn("_hc", F.lit(True))
    skus = products.select(norm("sku").alias("_sku")).distinct().withColumn("_hs", F.lit(True))
    j = spread_lookup(cur, cids, "customer_id", "line_id").join(skus, norm("sku") == F.col("_sku"), "left")
    miss_c = F.col("customer_id").isNotNull() & F.col("_hc").isNull()
    miss_s = F.col("_hs").isNull()
    missing = (F.when(miss_c & miss_s, "both").when(miss_c, "customer").when(miss_s, "sku"))
    return j.withColumn("missing", missing).drop("_hc", "_sku", "_hs")


def run_orphan_sales_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store matched lines and the reject list separately; return the reject list."""
    t = Tables(spark, root)
    flagged = stage(orphan_lines(t.invoice_lines, t.customers, t.products))
    store(spark, flagged.filter(F.col("missing").isNull()).drop("missing"), "sales_lines_matched", dataset_output(spark, root, out))
    rejects = flagged.filter(F.col("missing").isNotNull()).select("line_id", "customer_id", "sku",
                                                                  "missing")
    return store(spark, rejects, "sales_lines_rejected", dataset_output(spark, root, out))


ORPHAN_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE},
f AS (SELECT line_id, customer_id, sku,
             customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers
                                                             WHERE customer_id IS NOT NULL) AS mc,
             upper(trim(sku)) NOT IN (SELECT upper(trim(sku)) FROM products WHERE sku IS NOT NULL) AS ms
      FROM cur)
SELECT line_id, customer_id, sku,
       CASE WHEN mc AND ms THEN 'both' WHEN mc THEN 'customer' ELSE 'sku' END AS missing
FROM f WHERE mc OR ms"""
