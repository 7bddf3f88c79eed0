"""Inputs shared by many jobs: current lines, the product lookup, rule rows, parameters."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import fold, norm
from starforge.operators.dedup import current_lines, first_per_key, latest_per_key

# Default parameters of the reports.
AS_OF = "2025-12-31"
CALENDAR_START = "2021-01-01"
CALENDAR_END = "2025-12-31"
VAT_RATE = Decimal("0.18")
STANDARD_DISCOUNT = Decimal("0.05")
BASE_YEAR = 2024
CURRENT_YEAR = 2025

# Monthly demand factors, January to December.
MONTH_FACTORS = (0.95, 0.90, 1.00, 1.05, 1.00, 1.15, 1.25, 1.20, 0.95, 1.00, 1.10, 1.40)

PRODUCT_ORDER = ["list_price", "product_name", "brand", "category", "flavour", "litres", "package",
                 "units_per_case", "unit_cost", "sales_weight", "is_active", "image_url", "sku"]


def dec(x) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(x)))


def product_lookup(products: DataFrame) -> DataFrame:
    """One product per ``upper(trim(sku))``: the row with the lowest list price.

    Ties are broken on every other column, so exact copies of a row are interchangeable
    and need no separate de-duplication. Adds ``sku_n``, the matching form of the SKU.
    The catalogue is a small master, so joins against it are broadcast by the planner's
    size check.
    """
    p = products.withColumn("sku_n", norm("sku"))
    order = [F.col(c).asc_nulls_last() for c in PRODUCT_ORDER]
    return first_per_key(p, ["sku_n"], order)


def lines_with_products(lines: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Current lines joined to the product lookup on the normalised SKU.

    The lookup's columns come back prefixed ``p_``; the line's ``sku`` is normalised.
    """
    prod = product_lookup(products)
    prod = prod.select(F.col("sku_n"), *[F.col(c).alias(f"p_{c}") for c in
                                         ("product_name", "brand", "category", "list_price",
                                          "unit_cost", "sales_weight", "is_active")])
    cur = current_lines(lines).withColumn("sku", norm("sku"))
    return cur.join(prod, cur["sku"] == prod["sku_n"], how).drop("sku_n")


def rule_rows(rule_values: DataFrame, rule: str) -> DataFrame:
    return rule_values.filter(F.col("rule") == rule)


def customers_current(customers: DataFrame) -> DataFrame:
    """The customer master's current version: per ``customer_id`` the latest ``updated_at``."""
    return latest_per_key(customers, ["customer_id"], "updated_at")


def channel_of(customers: DataFrame, rule_values: DataFrame) -> DataFrame:
    """Per customer id, the channel master member matching its current raw channel
    (ignoring case and outer blanks), else ``UNMATCHED``."""
    cur = customers_current(customers).select("customer_id", fold("channel").alias("_ch"))
    master = rule_rows(rule_values, "channel").select(F.trim("member").alias("_member"),
                                                     fold("member").alias("_key")).distinct()
    joined = cur.join(master, cur["_ch"] == master["_key"], "left")
    return joined.select("customer_id", F.coalesce("_member", F.lit("UNMATCHED")).alias("channel"))


def region_of(provinces: DataFrame, upper: bool = True) -> DataFrame:
    """Province id -> region (trimmed; upper-cased when ``upper``)."""
    region = norm("region") if upper else F.trim("region")
    return provinces.select(F.col("province_id").alias("_pid"), region.alias("region"))


def revenue(quantity="quantity", price="unit_price") -> Column:
    """quantity x unit price as an exact decimal; null when the price is null."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price).cast("decimal(12,2)")


# DuckDB reference fragments used by the reference SQL of the jobs.
CURRENT_LINES_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
    FROM invoice_lines) WHERE rn = 1)"""

PRODUCT_LOOKUP_CTE = """prod AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, upper(trim(sku)) AS sku_n,
      row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY list_price ASC NULLS LAST,
        product_name ASC NULLS LAST, brand ASC NULLS LAST, category ASC NULLS LAST,
        flavour ASC NULLS LAST, litres ASC NULLS LAST, package ASC NULLS LAST,
        units_per_case ASC NULLS LAST, unit_cost ASC NULLS LAST, sales_weight ASC NULLS LAST,
        is_active ASC NULLS LAST, image_url ASC NULLS LAST, sku ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM products)) WHERE rn = 1)"""

CURRENT_CUSTOMERS_CTE = """cc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM customers) WHERE rn = 1)"""
