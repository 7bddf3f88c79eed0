"""Data-trust checks: column profiles, orphan keys, key uniqueness, weight tables,
excise rule coverage, and conforming the customer master to its declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import norm
from starforge.operators.conform import conform
from starforge.operators.quality import check_unique, column_profile, orphan_counts
from starforge.operators.weights import check_weights, normalize_weights
from starforge.plans.common import PRODUCT_LOOKUP_CTE, product_lookup, rule_rows
from starforge.session import dataset_output
from starforge.sources.sinks import store
from starforge.sources.tables import Tables, schema_of

QUALITY_TABLES = ("invoice_lines", "customers", "staff", "fleet", "stock_moves", "products",
                  "tax_rules", "provinces", "depots", "holidays", "org_units", "rule_values")

# Checked references: (child table, child column, parent table, parent column).
REFERENCES = (
    ("invoice_lines", "customer_id", "customers", "customer_id"),
    ("invoice_lines", "seller_id", "staff", "employee_id"),
    ("invoice_lines", "sku", "products", "sku"),
    ("invoice_lines", "dc_id", "depots", "site_id"),
    ("invoice_lines", "province_id", "provinces", "province_id"),
    ("stock_moves", "ref_line_id", "invoice_lines", "line_id"),
    ("stock_moves", "sku", "products", "sku"),
    ("staff", "dc_id", "depots", "site_id"),
    ("fleet", "dc_id", "depots", "site_id"),
    ("customers", "province_id", "provinces", "province_id"),
)

# Natural key of each master and fact table.
NATURAL_KEYS = (
    ("invoice_lines", "line_id"), ("customers", "customer_id"), ("staff", "employee_id"),
    ("fleet", "vehicle_id"), ("stock_moves", "move_id"), ("products", "sku"),
    ("tax_rules", "rule_id"), ("provinces", "province_id"), ("depots", "site_id"),
)


def quality_report(t: Tables, tables=QUALITY_TABLES, references=REFERENCES) -> DataFrame:
    """Per table and column: rows, nulls, repeated rows, and orphans for checked references."""
    profiles = reduce(DataFrame.unionByName, [column_profile(t.get(name), name) for name in tables])
    involved = {name: t.get(name) for child, _, parent, _ in references for name in (child, parent)}
    j = profiles.join(orphan_counts(involved, references), ["table_name", "column_name"], "left")
    return j.select("table_name", "column_name", "rows", "nulls", "repeated_rows", "orphans")


def run_data_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the report with the time it was taken; return the report columns."""
    report = quality_report(Tables(spark, root)).withColumn("checked_at", F.current_timestamp())
    stored = store(spark, report, "data_quality_report", dataset_output(spark, root, out))
    return stored.drop("checked_at")


def _quality_sql() -> str:
    rep = " UNION ALL ".join(
        f"SELECT '{name}' AS t, (SELECT count(*) FROM {name}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"
        for name in QUALITY_TABLES)
    cols = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {name}"
        for name in QUALITY_TABLES for c in _columns(name))
    orphan_rows = " UNION ALL ".join(
        f"SELECT '{c}' AS t, '{col}' AS c, (SELECT count(*) FROM {c} WHERE {col} IS NOT NULL AND "
        f"{col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphans"
        for c, col, p, pc in REFERENCES)
    return (f"WITH prof AS ({cols}), rep AS ({rep}), orph AS ({orphan_rows}) "
            "SELECT table_name, column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, "
            "CAST(rep.repeated_rows AS BIGINT) AS repeated_rows, CAST(orphans AS BIGINT) AS orphans "
            "FROM prof JOIN rep ON prof.table_name = rep.t "
            "LEFT JOIN orph ON prof.table_name = orph.t AND prof.column_name = orph.c")


def _columns(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]


DATA_QUALITY_SQL = _quality_sql()


def duplicate_keys(t: Tables, keys=NATURAL_KEYS) -> DataFrame:
    """Per table: rows against distinct natural keys, and how many keys repeat."""
    return reduce(DataFrame.unionByName, [
        check_unique(t.get(name), [key]).select(F.lit(name).alias("table_name"),
                                                F.lit(key).alias("key_column"), "rows",
                                                "distinct_keys", "repeated_keys", "extra_rows",
                                                "is_unique")
        for name, key in keys])


def run_duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows against distinct natural keys, and how many keys repeat."""
    return duplicate_keys(Tables(spark, root))


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{key}' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, "
    f"count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, "
    f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_rows, coalesce(sum(n), 0) = count(*) AS is_unique "
    f"FROM (SELECT {key}, count(*) AS n FROM {name} GROUP BY {key})"
    for name, key in NATURAL_KEYS)


# ---------------------------------------------------------------- weight tables

GROUPED_WEIGHT_RULES = ("tier_mix", "segment_mix", "model_mix")


def weight_groups(rule_values: DataFrame, provinces: DataFrame) -> DataFrame:
    """All weight tables in long form: (rule, group_key, member, weight)."""
    grouped = rule_values.filter(F.col("rule").isin(*GROUPED_WEIGHT_RULES)).select(
        "rule", "group_key", "member", F.col("value").alias("weight"))
    channel = rule_rows(rule_values, "channel").select(
        "rule", F.lit(None).cast("string").alias("group_key"), "member", F.col("value").alias("weight"))
    prov = provinces.select(F.lit("province_weight").alias("rule"),
                            F.lit(None).cast("string").alias("group_key"),
                            F.col("province_id").alias("member"), "weight")
    return grouped.unionByName(channel).unionByName(prov)


def weight_check(rule_values: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per weight group: members, total, tolerance (0.05 provinces, else 0.02) and ok."""
    groups = weight_groups(rule_values, provinces)
    tol = F.when(F.col("rule") == "province_weight", F.lit(0.05)).otherwise(F.lit(0.02))
    return check_weights(groups, "weight", ["rule", "group_key"], tol)


def run_weight_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Per weight group: members, total, tolerance (0.05 provinces, else 0.02) and ok."""
    t = Tables(spark, root)
    return weight_check(t.rule_values, t.provinces).select("rule", "group_key", "members", "total",
                                                           "tolerance", "ok")


WEIGHT_GROUPS_CTE = """wg AS (
  SELECT rule, group_key, member, value AS weight FROM rule_values
  WHERE rule IN ('tier_mix', 'segment_mix', 'model_mix')
  UNION ALL SELECT rule, CAST(NULL AS VARCHAR), member, value FROM rule_values WHERE rule = 'channel'
  UNION ALL SELECT 'province_weight', CAST(NULL AS VARCHAR), province_id, weight FROM provinces)"""

WEIGHT_CHECK_SQL = f"""
WITH {WEIGHT_GROUPS_CTE}
SELECT rule, group_key, count(*) AS members, sum(coalesce(weight, 0)) AS total,
       CASE WHEN rule = 'province_weight' THEN 0.05 ELSE 0.02 END AS tolerance,
       abs(sum(coalesce(weight, 0)) - 1) <= CASE WHEN rule = 'province_weight' THEN 0.05 ELSE 0.02 END AS ok
FROM wg GROUP BY rule, group_key"""


def normalized(rule_values: DataFrame, provinces: DataFrame) -> DataFrame:
    """Every weight table normalised to shares within its group, rounded to 6 places;
    a group summing to zero fails the job."""
    groups = weight_groups(rule_values, provinces).withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(0.0)))
    return normalize_weights(groups, "weight", ["rule", "group_key"], "share", digits=6)


def run_normalized_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every weight table normalised to shares within its group, rounded to 6 places; a group
    summing to zero fails the job."""
    t = Tables(spark, root)
    return normalized(t.rule_values, t.provinces).select("rule", "group_key", "member", "weight",
                                                         "share")


NORMALIZED_WEIGHTS_SQL = f"""
WITH {WEIGHT_GROUPS_CTE}
SELECT rule, group_key, member, coalesce(weight, 0) AS weight,
       CAST(round(CAST(coalesce(weight, 0) / sum(coalesce(weight, 0)) OVER (PARTITION BY rule, group_key)
            AS DECIMAL(38,18)), 6) AS DOUBLE) AS share
FROM wg"""


# ---------------------------------------------------------------- excise rules

def excise_audit(products: DataFrame, tax_rules: DataFrame) -> DataFrame:
    """Per product: matching excise rules, distinct rates among them, and a status."""
    prod = product_lookup(products).select(F.col("sku_n").alias("sku"), norm("brand").alias("brand"),
                                           norm("category").alias("category"))
    rules = tax_rules.select(norm("brand").alias("_b"), norm("category").alias("_c"), "has_excise",
                             "excise_rate")
    j = prod.join(rules, (prod["brand"] == rules["_b"]) & (prod["category"] == rules["_c"]), "left")
    agg = j.groupBy("sku", "brand", "category").agg(
        F.count("_b").alias("matching_rules"),
        F.count_distinct(F.when(F.col("_b").isNotNull(), F.struct("has_excise", "excise_rate")))
        .alias("distinct_rates"))
    status = (F.when(F.col("matching_rules") == 0, "unmatched")
               .when(F.col("distinct_rates") == 1, "matched").otherwise("conflict"))
    return agg.withColumn("status", status)


def run_excise_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per product: matching excise rules, distinct rates among them, and a status."""
    t = Tables(spark, root)
    return excise_audit(t.products, t.tax_rules)


EXCISE_AUDIT_SQL = f"""
WITH {PRODUCT_LOOKUP_CTE},
p AS (SELECT sku_n AS sku, upper(trim(brand)) AS brand, upper(trim(category)) AS category FROM prod),
r AS (SELECT upper(trim(brand)) AS b, upper(trim(category)) AS c, has_excise, excise_rate FROM tax_rules),
a AS (SELECT p.sku, p.brand, p.category, count(r.b) AS matching_rules,
             count(DISTINCT CASE WHEN r.b IS NOT NULL THEN (r.has_excise, r.excise_rate) END) AS distinct_rates
      FROM p LEFT JOIN r ON p.brand = r.b AND p.category = r.c GROUP BY ALL)
SELECT *, CASE WHEN matching_rules = 0 THEN 'unmatched' WHEN distinct_rates = 1 THEN 'matched'
               ELSE 'conflict' END AS status FROM a"""


# ---------------------------------------------------------------- conforming

CUSTOMER_DIMENSION_DDL = (
    "customer_id string, customer_name string, province_id string, channel_id string, "
    "segment string, cluster_id tinyint, signup_date date, is_active boolean, lat float, "
    "lon float, signup_year smallint"
)


def conform_customers(customers: DataFrame) -> DataFrame:
    """Raw customer rows conformed to the customer-dimension schema, row for row."""
    return conform(customers, CUSTOMER_DIMENSION_DDL)


def run_conform_customer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows conformed to the customer-dimension schema, row for row."""
    return conform_customers(Tables(spark, root).customers)


CONFORM_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, province_id, '' AS channel_id, segment,
       CAST(cluster_id AS TINYINT) AS cluster_id, signup_date, is_active,
       CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon, CAST(0 AS SMALLINT) AS signup_year
FROM customers"""

