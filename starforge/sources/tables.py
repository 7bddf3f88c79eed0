"""Declared schemas of the raw input tables and readers for them.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Readers pass the
declared schema so that a scan never infers types, and so Catalyst can prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_DDL = (
    "line_id bigint, invoice_no string, line_no int, sold_at timestamp_ntz, sold_date date, "
    "date_key string, customer_id string, seller_id string, dc_id string, route_code string, "
    "province_id string, sku string, promo_id string, quantity int, unit_price decimal(12,2), "
    "discount_pct double, payment_type string, payment_method string, invoice_status string, "
    "sale_type string, delivery_lat double, delivery_lon double, note string, loaded_at timestamp_ntz"
)
CUSTOMERS_DDL = (
    "customer_id string, customer_name string, province_id string, channel string, segment string, "
    "cluster_id smallint, signup_date date, is_active boolean, lat double, lon double, "
    "updated_at timestamp_ntz"
)
STAFF_DDL = (
    "employee_id string, full_name string, department string, title string, dc_id string, "
    "home_province_id string, hire_date date, monthly_salary decimal(12,2), status string, "
    "birth_date date, contract_type string"
)
FLEET_DDL = (
    "vehicle_id string, plate string, dc_id string, model string, build_year smallint, "
    "odometer_km bigint, status string, has_gps boolean, purchase_value decimal(14,2)"
)
STOCK_MOVES_DDL = (
    "move_id bigint, moved_at timestamp_ntz, sku string, location_id string, location_type string, "
    "reason string, qty_in int, qty_out int, unit_cost decimal(12,2), ref_line_id bigint, "
    "loaded_at timestamp_ntz"
)
PRODUCTS_DDL = (
    "sku string, product_name string, brand string, category string, flavour string, litres double, "
    "package string, units_per_case int, list_price decimal(10,2), unit_cost decimal(10,2), "
    "sales_weight double, is_active boolean, image_url string"
)
TAX_RULES_DDL = (
    "rule_id string, brand string, variety string, category string, subcategory string, "
    "has_excise boolean, excise_rate double"
)
PROVINCES_DDL = (
    "province_id string, province_name string, region string, population int, area_km2 int, "
    "lat double, lon double, weight double"
)
DEPOTS_DDL = (
    "site_id string, site_name string, site_type string, province_name string, region string, "
    "lat double, lon double, pallets int, capacity_lts_day bigint, status string, opened_on date"
)
HOLIDAYS_DDL = "holiday_date date, holiday_name string"
ORG_UNITS_DDL = (
    "department string, roles array<struct<title: string, min_salary: int, max_salary: int, "
    "headcount: int>>"
)
ROUTE_PLAN_DDL = "route_code string, dc_id string, visit_days array<int>, capacity_units int"
PAYMENTS_DDL = "payment_id bigint, invoice_no string, paid_at timestamp_ntz, amount decimal(14,2)"
RULE_VALUES_DDL = "rule string, group_key string, member string, value double, label string"

SCHEMAS: dict[str, str] = {
    "invoice_lines": INVOICE_LINES_DDL,
    "customers": CUSTOMERS_DDL,
    "staff": STAFF_DDL,
    "fleet": FLEET_DDL,
    "stock_moves": STOCK_MOVES_DDL,
    "products": PRODUCTS_DDL,
    "tax_rules": TAX_RULES_DDL,
    "provinces": PROVINCES_DDL,
    "depots": DEPOTS_DDL,
    "holidays": HOLIDAYS_DDL,
    "org_units": ORG_UNITS_DDL,
    "rule_values": RULE_VALUES_DDL,
    "route_plan": ROUTE_PLAN_DDL,
    "payments": PAYMENTS_DDL,
}

# Tables that grow with the business; the rest are small masters and rule tables.
GROWING = ("invoice_lines", "customers", "staff", "fleet", "stock_moves", "payments")


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(12,2)": T.DecimalType(12, 2), "decimal(14,2)": T.DecimalType(14, 2),
    "array<int>": T.ArrayType(T.IntegerType()),
}
ROLE_TYPE = T.ArrayType(T.StructType([
    T.StructField("title", T.StringType()), T.StructField("min_salary", T.IntegerType()),
    T.StructField("max_salary", T.IntegerType()), T.StructField("headcount", T.IntegerType())]))


def _struct(name: str, ddl: str) -> T.StructType:
    if name == "org_units":
        return T.StructType([T.StructField("department", T.StringType()), T.StructField("roles", ROLE_TYPE)])
    fields = [part.split(" ", 1) for part in ddl.split(", ")]
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[t]) for n, t in fields])


_STRUCTS = {name: _struct(name, ddl) for name, ddl in SCHEMAS.items()}


def schema_of(name: str) -> T.StructType:
    """The declared StructType of an input table (a fresh copy)."""
    return T.StructType(list(_STRUCTS[name].fields))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables under one folder.

    ``Tables(spark, root).invoice_lines`` scans the table when first asked for; the plan
    stays lazy, so only the columns a job uses are read. ``overrides`` replaces named
    inputs with other DataFrames (for example a stored current-lines table).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
