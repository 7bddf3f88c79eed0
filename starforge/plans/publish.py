"""Publishing the star: build every dimension once, store it, and build dependants from
the stored copies; and the sales fact with its keys into them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.text import fold
from starforge.operators.joins import spread_lookup
from starforge.plans import dimensions as dim
from starforge.plans import sales
from starforge.plans.common import CURRENT_LINES_CTE
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

STAR_TABLES = ("calendar", "geography", "plants", "warehouses", "departments", "positions", "dcs",
               "products", "channels", "clusters", "customers", "employees", "sellers", "vehicles",
               "routes", "promotions")


def publish_star(spark: SparkSession, t: Tables, out: str) -> dict[str, DataFrame]:
    """Build and store the sixteen star tables in dependency order.

    Each table is written once (replacing an earlier copy), registered as a temporary
    view under its name, and read back from storage for the builders that depend on it,
    so no builder's plan is recomputed downstream. Any failing builder raises and stops
    the job before a partial set can be reported.
    """
    stored: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        s = store(spark, df, name, out)
        s.createOrReplaceTempView(name)
        stored[name] = s
        return s

    put("calendar", dim.build_calendar(spark, t.holidays))
    put("geography", dim.build_geography(t.provinces, t.rule_values))
    put("plants", dim.plants(t.depots))
    put("warehouses", dim.build_warehouses(stored["plants"]))
    deps = put("departments", dim.build_departments(t.org_units))
    pos = put("positions", dim.build_positions(t.org_units, deps))
    dcs = put("dcs", dim.build_dcs(t.depots, t.provinces))
    put("products", dim.build_products(t.products, t.tax_rules))
    put("channels", dim.build_channels(t.rule_values))
    clusters = put("clusters", dim.build_clusters(t.rule_values))
    put("customers", dim.build_customers(t.customers, t.provinces, t.rule_values, clusters))
    emp = put("employees", dim.build_employees(t.staff, deps, pos, dcs, t.provinces))
    sellers = put("sellers", dim.build_sellers(emp, pos, t.rule_values))
    vehicles = put("vehicles", dim.build_vehicles(t.fleet, dcs, t.rule_values))
    quota = dim.materialize(dim.route_quota(dcs, t.depots, vehicles, sellers))
    put("routes", dim.build_routes(quota, dcs, t.provinces, vehicles, sellers))
    put("promotions", dim.build_promotions(t.rule_values))
    return stored


def stored_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table with the number of rows read back from storage."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(name).alias("table_name"), "stored_rows")
        for name, df in stored.items()])


def run_publish_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the star under ``out`` (default: the session's output folder) and report
    the stored row counts."""
    target = dataset_output(spark, root, out).rstrip("/") + "/star"
    return stored_counts(publish_star(spark, Tables(spark, root), target))


FACT_KEYS = ("customer_key", "seller_id", "dc_id", "geo_key", "channel_key", "promo_id")
FACT_COLUMNS = ("line_id", "invoice_no", "date_key", "customer_key", "seller_id", "dc_id", "route_code", "geo_key", "channel_key",
                "promo_id", "sku", "quantity", "price", "gross", "discount", "net", "excise", "vat", "cost", "margin", "avg_ticket",
                "payment_type", "payment_method", "invoice_status", "sale_type", "delivery_lat", "delivery_lon")
LINE_COLUMNS = ("route_code", "promo_id", "payment_method", "sale_type", "delivery_lat", "delivery_lon")


def sales_fact(t: Tables) -> DataFrame:
    """Every priced sales line with its amounts, the customer's mean ticket to date and its keys into the
    dimensions; a key without a member is ``UNKNOWN``. Adds ``sale_month``, the first day of the month."""
    lines = dim.materialize(sales.margin_waterfall(t.invoice_lines, t.products, t.tax_rules, carry=LINE_COLUMNS))
    invoices = dim.materialize(sales.invoice_rollup(lines).select("invoice_no", "customer_id", "invoice_date", "payable"))
    tickets = (invoices.join(sales.average_ticket(invoices), ["customer_id", "invoice_date"])
               .select("invoice_no", "avg_ticket"))
    channels = (dim.build_channels(t.rule_values).groupBy(fold("channel_name").alias("_channel"))
                .agg(F.min("channel_key").alias("channel_key")))
    customers = dim.build_customers(t.customers, t.provinces, t.rule_values, dim.build_clusters(t.rule_values))
    customers = (customers.withColumn("_channel", fold("channel")).join(channels, "_channel", "left")
                 .select("customer_id", "customer_key", "channel_key"))
    # What the customer and the invoice add is joined once per invoice, so that the many wide lines move only once for it.
    parties = spread_lookup(lines.select("invoice_no", "customer_id").distinct(), customers, "customer_id", "invoice_no")
    parties = (parties.join(tickets, "invoice_no", "left")
               .withColumnsRenamed({"invoice_no": "_invoice", "customer_id": "_customer"}))
    same = F.col("invoice_no").eqNullSafe(F.col("_invoice")) & F.col("customer_id").eqNullSafe(F.col("_customer"))
    fact = lines.withColumn("promo_id", F.coalesce("promo_id", F.lit("PROM-000"))).join(parties, same, "left")
    # The dimensions come last: they are known to be small by the time the join above is done.
    fact = fact.join(dim.build_geography(t.provinces, t.rule_values).select("province_id", "geo_key"), "province_id", "left")
    members = {"seller_id": dim.sellers_of(t), "dc_id": dim.parent_dimensions(t)["dcs"],
               "promo_id": dim.build_promotions(t.rule_values)}
    for key, dimension in members.items():
        known = dimension.select(key, F.lit(True).alias("_known")).distinct()
        fact = (fact.join(known, key, "left").withColumn(key, F.when(F.col("_known"), F.col(key))).drop("_known"))
    return (fact.withColumns({key: F.coalesce(key, F.lit("UNKNOWN")) for key in FACT_KEYS})
            .withColumn("date_key", F.date_format("sold_date", "yyyyMMdd"))
            .select(*FACT_COLUMNS, month_start("sold_date").alias("sale_month")))


def run_publish_sales_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the sales fact by month of sale as ``star_sales``, and per key how many of its lines are
    ``UNKNOWN`` as ``star_sales_unknown``."""
    target = dataset_output(spark, root, out)
    # Rebalancing gives each month few files, and a large month several tasks.
    fact = store(spark, sales_fact(Tables(spark, root)).hint("rebalance", "sale_month"), "star_sales", target, ["sale_month"])
    unknown = fact.agg(*[F.count_if(F.col(key) == "UNKNOWN").alias(key) for key in FACT_KEYS])
    store(spark, unknown.unpivot([], list(FACT_KEYS), "key", "unknown_lines"), "star_sales_unknown", target)
    return fact.drop("sale_month")


SALES_FACT_SQL = f"""
WITH wf AS ({sales.WATERFALL_SQL}), inv AS ({sales.INVOICES_SQL}), tick AS ({sales.AVG_TICKET_SQL}),
cust AS ({dim.CUSTOMERS_SQL}), chan AS ({dim.CHANNELS_SQL}), geo AS ({dim.GEOGRAPHY_SQL}), cen AS ({dim.DCS_SQL}),
sell AS ({dim.SELLERS_SQL}), prom AS ({dim.PROMOTIONS_SQL}), {CURRENT_LINES_CTE}
SELECT wf.line_id, wf.invoice_no, strftime(wf.sold_date, '%Y%m%d') AS date_key, coalesce(cust.customer_key, 'UNKNOWN') AS customer_key,
       CASE WHEN c.seller_id IN (SELECT seller_id FROM sell) THEN c.seller_id ELSE 'UNKNOWN' END AS seller_id,
       CASE WHEN c.dc_id IN (SELECT dc_id FROM cen) THEN c.dc_id ELSE 'UNKNOWN' END AS dc_id, c.route_code,
       coalesce(geo.geo_key, 'UNKNOWN') AS geo_key,
       coalesce((SELECT min(channel_key) FROM chan WHERE lower(trim(channel_name)) = lower(trim(cust.channel))), 'UNKNOWN') AS channel_key,
       CASE WHEN coalesce(c.promo_id, 'PROM-000') IN (SELECT promo_id FROM prom) THEN coalesce(c.promo_id, 'PROM-000')
            ELSE 'UNKNOWN' END AS promo_id,
       wf.sku, wf.quantity, wf.price, wf.gross, wf.discount, wf.net, wf.excise, wf.vat, wf.cost, wf.margin, tick.avg_ticket,
       c.payment_type, c.payment_method, c.invoice_status, c.sale_type, c.delivery_lat, c.delivery_lon
FROM wf JOIN cur c USING (line_id) LEFT JOIN cust ON cust.customer_id = wf.customer_id
LEFT JOIN geo ON geo.province_id = c.province_id LEFT JOIN inv ON inv.invoice_no = wf.invoice_no
LEFT JOIN tick ON tick.customer_id = inv.customer_id AND tick.invoice_date = inv.invoice_date"""
