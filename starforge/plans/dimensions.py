"""Dimension builders of the commercial star schema.

Each builder takes the raw master or rule tables (and, where a dimension depends on
another, that parent dimension) as DataFrames and returns the conformed dimension.
Missing attributes are allocated repeatably: the draw ``u(key, decision)`` depends
only on the row key, so allocations are identical on any cluster size and on rerun.
Rule tables are small and are joined by broadcast; the large inputs (customers,
staff, fleet) are only ever scanned, deduplicated by key and joined to those lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import (date_key, fiscal_month, fiscal_quarter, fiscal_year,
                                       is_payday, is_weekend, iso_weekday, tenure_years)
from starforge.functions.geo import geodesic_km
from starforge.functions.keys import key_format, u
from starforge.functions.text import capitalize_first, classify, contains_any, fold, norm, recode
from starforge.operators.calendar import date_spine
from starforge.operators.dedup import first_per_key, latest_per_key
from starforge.operators.pool import assign_from_pool, assign_from_pools, expand
from starforge.operators.ranking import sequence_numbers
from starforge.operators.weights import assign_weighted, cumulative_bounds, normalize_weights
from starforge.plans.common import (AS_OF, CALENDAR_END, CALENDAR_START, MONTH_FACTORS,
                                    product_lookup, rule_rows)
from starforge.session import dataset_output, ensure_checkpoint_dir
from starforge.sources.sinks import store
from starforge.sources.tables import Tables

MONEY = "decimal(18,2)"

# ---------------------------------------------------------------- rule values

# Name of a day that is not a holiday.
NO_HOLIDAY = "No Feriado"
# Department type and level by case-sensitive keywords in the department code; first wins.
DEPARTMENT_TYPES = (("Operativo", ("Logis", "Planta", "Seguridad", "Servicios")),
                    ("Comercial", ("Ventas", "Marketing")))
DEPARTMENT_LEVELS = (("Dirección", ("Direccion", "Gerencia")),)
COMMERCIAL_KEYWORDS = ("Ventas", "Marketing")
# Position seniority by case-sensitive keywords in the title; first group wins.
SENIORITY = (("Gerencial/Directivo", ("Gerente", "Director", "Jefe", "Vicepresidente")),
             ("Mando Medio/Especialista", ("Coordinador", "Supervisor", "Especialista", "Ingeniero",
                                           "Analista", "Abogado", "Contador", "KAM")))
OPERATIVE = "Operativo/Técnico"
# Local product category -> global category; other values pass through.
GLOBAL_CATEGORY = {"Gaseosas": "CSD", "Aguas": "Water", "Jugos": "Juice", "Energizantes": "Energy",
                   "Isotonicos": "Sports", "Te Frio": "Tea", "Lacteos": "Dairy"}
# Seasonality factor by global category; 1.0 otherwise.
CATEGORY_SEASON = {"Energy": 1.10, "Sports": 1.05}
# The member that stands for "no promotion".
NO_PROMOTION = ("PROM-000", "Sin Promoción", "Venta regular sin descuento ni incentivo promocional")
# Cluster probabilities for customers without a cluster.
PREMIUM_SEGMENTS = ("A", "B")
# Manager titles and the fallback seller profiles.
MANAGER_KEYWORDS = ("Gerente", "Supervisor")
PRESALE_PROFILE, PROMOTER_PROFILE = "Vendedor Preventa", "Promotor"
# Route planning constants.
ROUTE_FLOOR, ROUTES_PER_VEHICLE, PALLETS_PER_ROUTE, UNBOUNDED_CAP = 10, 2, 50, 10000
DETOUR = 1.45
DENSE_REGION = "capital"
FREQUENCY_MIX = (("Diario", 0.3), ("Interdiario", 0.5), ("Semanal", 0.2))
TOLL_MIX = ((0, 0.6), (50, 0.2), (100, 0.1), (200, 0.1))
KM_PER_YEAR = 20000
MODEL_YEAR = 2025


def _literal_weights(spark: SparkSession, pairs) -> DataFrame:
    """A small weight table from literal (member, weight) pairs, ordered as given."""
    rows = [(i, str(m), float(w)) for i, (m, w) in enumerate(pairs)]
    return spark.createDataFrame(rows, "ord int, member string, weight double")


def _ordered_bounds(weights: DataFrame) -> DataFrame:
    """[lo, hi) bounds of a literal weight table in its given order."""
    b = cumulative_bounds(weights.withColumn("_key", F.format_string("%05d", "ord")), "_key", "weight")
    return b.join(weights.select(F.format_string("%05d", "ord").alias("_key"), "member"), "_key") \
            .drop("_key")


# ---------------------------------------------------------------- calendar

def build_calendar(spark: SparkSession, holidays: DataFrame, start: str = CALENDAR_START,
                   end: str = CALENDAR_END, month_factors=MONTH_FACTORS,
                   fiscal_start_month: int = 7) -> DataFrame:
    """Daily calendar with date parts, fiscal periods, day flags, holidays and factors.

    Neighbouring holidays are found by joining the day spine to the holiday dates shifted
    by one day, so no window over the whole calendar is needed.
    """
    days = date_spine(spark, start, end, "date")
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    names = holidays.distinct().groupBy(F.col("holiday_date").alias("_h")).agg(
        F.min("holiday_name").alias("_name"))
    inside = names.filter((F.col("_h") >= lo) & (F.col("_h") <= hi)).select("_h")
    nxt = inside.select(F.date_sub("_h", 1).alias("_eve"))
    prv = inside.select(F.date_add("_h", 1).alias("_after"))
    d = (days.join(names, days["date"] == names["_h"], "left")
             .join(nxt, days["date"] == nxt["_eve"], "left")
             .join(prv, days["date"] == prv["_after"], "left"))
    factors = F.create_map(*[x for i, f in enumerate(month_factors) for x in (F.lit(i + 1), F.lit(f))])
    is_hol = F.col("_h").isNotNull()
    eve, after = F.col("_eve").isNotNull(), F.col("_after").isNotNull()
    holiday_factor = (F.when(is_hol, 0.6).when(eve & after, 0.99).when(eve, 1.1).when(after, 0.9)
                       .otherwise(1.0))
    dt = F.col("date")
    out = d.select(
        date_key(dt).cast("int").alias("date_key"), dt.alias("date"),
        F.year(dt).cast("smallint").alias("year"), F.month(dt).cast("tinyint").alias("month"),
        F.dayofmonth(dt).cast("tinyint").alias("day"), iso_weekday(dt).cast("tinyint").alias("iso_weekday"),
        F.date_format(dt, "EEEE").alias("day_name"), F.dayofyear(dt).cast("smallint").alias("day_of_year"),
        F.weekofyear(dt).cast("tinyint").alias("iso_week"), F.quarter(dt).cast("tinyint").alias("quarter"),
        fiscal_year(dt, fiscal_start_month).cast("smallint").alias("fiscal_year"),
        fiscal_month(dt, fiscal_start_month).cast("tinyint").alias("fiscal_month"),
        fiscal_quarter(dt, fiscal_start_month).cast("tinyint").alias("fiscal_quarter"),
        is_weekend(dt).alias("is_weekend"), is_payday(dt).alias("is_payday"), is_hol.alias("is_holiday"),
        F.coalesce("_name", F.lit(NO_HOLIDAY)).alias("holiday_name"),
        F.element_at(factors, F.month(dt)).cast("double").alias("month_factor"),
        holiday_factor.cast("double").alias("holiday_factor"))
    return out.withColumn("season_factor", F.col("month_factor") * F.col("holiday_factor"))


CALENDAR_SQL = """
WITH days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
names AS (SELECT holiday_date AS h, min(holiday_name) AS name FROM (SELECT DISTINCT * FROM holidays) GROUP BY ALL),
ins AS (SELECT h FROM names WHERE h BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'),
mf AS (SELECT * FROM (VALUES (1, 0.95), (2, 0.90), (3, 1.00), (4, 1.05), (5, 1.00), (6, 1.15), (7, 1.25),
                             (8, 1.20), (9, 0.95), (10, 1.00), (11, 1.10), (12, 1.40)) t(m, f)),
x AS (SELECT d.date, n.name, n.h IS NOT NULL AS hol,
             d.date + 1 IN (SELECT h FROM ins) AS eve, d.date - 1 IN (SELECT h FROM ins) AS aft
      FROM days d LEFT JOIN names n ON d.date = n.h)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS SMALLINT) AS year,
       CAST(month(date) AS TINYINT) AS month, CAST(day(date) AS TINYINT) AS day,
       CAST(isodow(date) AS TINYINT) AS iso_weekday, dayname(date) AS day_name,
       CAST(dayofyear(date) AS SMALLINT) AS day_of_year, CAST(weekofyear(date) AS TINYINT) AS iso_week,
       CAST(quarter(date) AS TINYINT) AS quarter, CAST(year(date - INTERVAL 6 MONTH) AS SMALLINT) AS fiscal_year,
       CAST(month(date - INTERVAL 6 MONTH) AS TINYINT) AS fiscal_month,
       CAST((month(date - INTERVAL 6 MONTH) + 2) // 3 AS TINYINT) AS fiscal_quarter,
       isodow(date) >= 5 AS is_weekend, day(date) IN (15, 28, 29, 30, 31) AS is_payday, hol AS is_holiday,
       coalesce(name, 'No Feriado') AS holiday_name, CAST(mf.f AS DOUBLE) AS month_factor,
       CASE WHEN hol THEN 0.6 WHEN eve AND aft THEN 0.99 WHEN eve THEN 1.1 WHEN aft THEN 0.9 ELSE 1.0 END::DOUBLE
         AS holiday_factor,
       CAST(mf.f AS DOUBLE) * CASE WHEN hol THEN 0.6 WHEN eve AND aft THEN 0.99 WHEN eve THEN 1.1
         WHEN aft THEN 0.9 ELSE 1.0 END::DOUBLE AS season_factor
FROM x JOIN mf ON month(x.date) = mf.m"""


# ---------------------------------------------------------------- geography

def build_geography(provinces: DataFrame, rule_values: DataFrame, fallback_region: str = "Capital",
                    seed_salt: str = "tier") -> DataFrame:
    """Provinces keyed in id order, with weight share, density and a socio-economic tier
    allocated from the region's tier mix (the fallback region's mix when it has none)."""
    mix = rule_rows(rule_values, "tier_mix").withColumn("_gk", fold("group_key"))
    bounds = cumulative_bounds(mix, "member", "value", by=["_gk"])
    groups = mix.select(F.col("_gk").alias("_known")).distinct()
    p = provinces.withColumn("region", F.trim("region"))
    p = p.join(groups, fold("region") == groups["_known"], "left")
    p = p.withColumn("_gk", F.coalesce("_known", F.lit(fallback_region.lower()))).drop("_known")
    p = assign_weighted(p, bounds, u("province_id", seed_salt), "member", "tier", on=[(F.col("_gk"), "_gk")])
    p = normalize_weights(p, "weight", (), "weight_share")
    p = sequence_numbers(p, [F.col("province_id").asc()], "_seq")
    density = F.when(F.col("area_km2").isNull() | (F.col("area_km2") == 0), F.lit(None)).otherwise(
        F.round(F.col("population").cast("decimal(20,0)") / F.col("area_km2").cast("decimal(20,0)"), 1)
        .cast("double"))
    return p.select(key_format("DO-", "_seq", 2).alias("geo_key"), "province_id", "province_name",
                    "region", "population", density.alias("density"), "lat", "lon", "weight_share",
                    "tier", F.lit(True).alias("is_active"))


def _alloc_sql(draw: str, bounds: str, group_cond: str) -> str:
    """DuckDB: first member of ``bounds`` whose upper bound exceeds the draw."""
    return (f"(SELECT b.member FROM {bounds} b WHERE {group_cond} AND b.hi > {draw} "
            f"ORDER BY b.hi LIMIT 1)")


def _bounds_sql(name: str, source: str, group: str) -> str:
    return f"""{name} AS (
  SELECT {group} AS g, member, hi FROM (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY {group} ORDER BY member DESC) = 1 THEN 1.0
                   ELSE sum(w) OVER (PARTITION BY {group} ORDER BY member ROWS BETWEEN UNBOUNDED PRECEDING
                        AND CURRENT ROW) / sum(w) OVER (PARTITION BY {group}) END AS hi
    FROM (SELECT *, coalesce(value, 0) AS w FROM {source} WHERE coalesce(value, 0) > 0)))"""


def _u_sql(key: str, salt: str) -> str:
    return f"(('0x' || substr(md5('42|{salt}|' || {key}), 1, 13))::BIGINT / 4503599627370496.0::DOUBLE)"


GEOGRAPHY_SQL = f"""
WITH mix AS (SELECT *, lower(trim(group_key)) AS gk FROM rule_values WHERE rule = 'tier_mix'),
{_bounds_sql('tb', 'mix', 'gk')},
p AS (SELECT *, trim(region) AS reg,
             CASE WHEN lower(trim(region)) IN (SELECT gk FROM mix) THEN lower(trim(region)) ELSE 'capital' END AS g,
             {_u_sql('province_id', 'tier')} AS u FROM provinces)
SELECT 'DO-' || printf('%02d', row_number() OVER (ORDER BY province_id)) AS geo_key, province_id, province_name,
       reg AS region, population,
       CASE WHEN area_km2 IS NULL OR area_km2 = 0 THEN NULL
            ELSE CAST(round(CAST(population AS DECIMAL(20,0)) / CAST(area_km2 AS DECIMAL(20,0)), 1) AS DOUBLE) END
         AS density, lat, lon, coalesce(weight, 0) / sum(coalesce(weight, 0)) OVER () AS weight_share,
       {_alloc_sql('p.u', 'tb', 'b.g = p.g')} AS tier, true AS is_active
FROM p"""


# ---------------------------------------------------------------- plants and warehouses

def plants(depots: DataFrame) -> DataFrame:
    """Depot rows that are plants, kept as given."""
    return depots.filter(fold("site_type") == "planta")


def build_warehouses(depots: DataFrame) -> DataFrame:
    """One warehouse per plant, keyed from the plant and placed at it."""
    p = plants(depots)
    return p.select(F.concat(F.lit("ALM-"), "site_id").alias("warehouse_id"),
                    F.col("site_id").alias("plant_id"),
                    F.concat(F.lit("Almacen "), "site_name").alias("warehouse_name"),
                    "lat", "lon", "pallets", "capacity_lts_day", "status")


WAREHOUSES_SQL = """
SELECT 'ALM-' || site_id AS warehouse_id, site_id AS plant_id, 'Almacen ' || site_name AS warehouse_name,
       lat, lon, pallets, capacity_lts_day, status
FROM depots WHERE lower(trim(site_type)) = 'planta'"""


# ---------------------------------------------------------------- organisation

def build_departments(org_units: DataFrame) -> DataFrame:
    """Departments keyed in code order, typed and levelled by keyword rules."""
    roles = org_units.select(F.trim("department").alias("dept_code"),
                             F.explode_outer("roles").alias("_role"))
    agg = roles.groupBy("dept_code").agg(
        F.count("_role").cast("int").alias("role_count"),
        F.coalesce(F.sum(F.coalesce(F.col("_role.headcount"), F.lit(0))), F.lit(0))
        .cast("int").alias("planned_headcount"))
    agg = sequence_numbers(agg, [F.col("dept_code").asc()], "_seq")
    return agg.select(key_format("DEP-", "_seq", 2).alias("dept_key"), "dept_code",
                      F.regexp_replace("dept_code", "_", " ").alias("dept_name"),
                      classify("dept_code", DEPARTMENT_TYPES, "Administrativo").alias("dept_type"),
                      classify("dept_code", DEPARTMENT_LEVELS, "Operativo").alias("org_level"),
                      "role_count", "planned_headcount")


DEPARTMENTS_CTE = """dep AS (
  SELECT 'DEP-' || printf('%02d', row_number() OVER (ORDER BY dept_code)) AS dept_key, dept_code,
         replace(dept_code, '_', ' ') AS dept_name,
         CASE WHEN contains(dept_code, 'Logis') OR contains(dept_code, 'Planta') OR contains(dept_code, 'Seguridad')
                OR contains(dept_code, 'Servicios') THEN 'Operativo'
              WHEN contains(dept_code, 'Ventas') OR contains(dept_code, 'Marketing') THEN 'Comercial'
              ELSE 'Administrativo' END AS dept_type,
         CASE WHEN contains(dept_code, 'Direccion') OR contains(dept_code, 'Gerencia') THEN 'Dirección'
              ELSE 'Operativo' END AS org_level,
         CAST(role_count AS INTEGER) AS role_count, CAST(planned_headcount AS INTEGER) AS planned_headcount
  FROM (SELECT trim(department) AS dept_code, sum(coalesce(len(roles), 0)) AS role_count,
               coalesce(sum((SELECT sum(coalesce(r.headcount, 0)) FROM unnest(roles) t(r))), 0) AS planned_headcount
        FROM org_units GROUP BY ALL))"""

DEPARTMENTS_SQL = f"WITH {DEPARTMENTS_CTE} SELECT * FROM dep"


def build_positions(org_units: DataFrame, departments: DataFrame) -> DataFrame:
    """One position per role of a known department, keyed in (department, role) order."""
    roles = org_units.select(F.trim("department").alias("dept_code"),
                             F.posexplode("roles").alias("_pos", "_role"))
    deps = departments.select(F.col("dept_code").alias("_code"), "dept_key")
    j = roles.join(deps, roles["dept_code"] == deps["_code"], "inner")
    j = sequence_numbers(j, [F.col("dept_code").asc(), F.col("_pos").asc()], "_seq")
    lo = F.coalesce(F.col("_role.min_salary"), F.lit(0)).cast("double")
    hi = F.coalesce(F.col("_role.max_salary"), F.lit(0)).cast("double")
    return j.select(key_format("PUE-", "_seq", 3).alias("position_key"), "dept_key",
                    F.col("_role.title").alias("title"),
                    classify(F.col("_role.title"), SENIORITY, OPERATIVE).alias("seniority"),
                    lo.alias("min_salary"), hi.alias("max_salary"), ((lo + hi) / 2).alias("salary_mid"),
                    contains_any("dept_code", COMMERCIAL_KEYWORDS).alias("is_commercial"),
                    F.col("_role.headcount").alias("headcount"))


POSITIONS_CTE = f"""{DEPARTMENTS_CTE},
pos AS (
  SELECT 'PUE-' || printf('%03d', row_number() OVER (ORDER BY o.dept_code, o.i)) AS position_key, dep.dept_key,
         o.title,
         CASE WHEN contains(o.title, 'Gerente') OR contains(o.title, 'Director') OR contains(o.title, 'Jefe')
                OR contains(o.title, 'Vicepresidente') THEN 'Gerencial/Directivo'
              WHEN contains(o.title, 'Coordinador') OR contains(o.title, 'Supervisor') OR contains(o.title, 'Especialista')
                OR contains(o.title, 'Ingeniero') OR contains(o.title, 'Analista') OR contains(o.title, 'Abogado')
                OR contains(o.title, 'Contador') OR contains(o.title, 'KAM') THEN 'Mando Medio/Especialista'
              ELSE 'Operativo/Técnico' END AS seniority,
         CAST(coalesce(o.min_salary, 0) AS DOUBLE) AS min_salary, CAST(coalesce(o.max_salary, 0) AS DOUBLE) AS max_salary,
         (coalesce(o.min_salary, 0) + coalesce(o.max_salary, 0)) / 2.0 AS salary_mid,
         contains(o.dept_code, 'Ventas') OR contains(o.dept_code, 'Marketing') AS is_commercial, o.headcount
  FROM (SELECT trim(department) AS dept_code, generate_subscripts(roles, 1) AS i, unnest(roles, recursive := true)
        FROM org_units WHERE roles IS NOT NULL) o
  JOIN dep ON o.dept_code = dep.dept_code)"""

POSITIONS_SQL = f"WITH {POSITIONS_CTE} SELECT * FROM pos"


# ---------------------------------------------------------------- distribution centres

def build_dcs(depots: DataFrame, provinces: DataFrame, default_pallets: int = 2000) -> DataFrame:
    """Non-plant sites resolved to a province (by exact name, else the first province by
    id) and to that province's region, with defaults for missing attributes. The main
    centre (type Principal, lowest id) is attached to the lowest plant."""
    sites = depots.filter(fold("site_type") != "planta")
    by_name = first_per_key(provinces.select("province_name", "province_id", "region"),
                            ["province_name"], [F.col("province_id").asc()]) \
        .select(F.col("province_name").alias("_pn"), F.col("province_id").alias("_pid"),
                F.col("region").alias("_preg"))
    first = (provinces.select(F.col("province_id").alias("_fid"), F.col("region").alias("_freg"))
                      .orderBy("_fid").limit(1).withColumn("_k", F.lit(1)))
    plant = (plants(depots).agg(F.min("site_id").alias("_plant")).withColumn("_k", F.lit(1)))
    dc_type = capitalize_first("site_type")
    main = (sites.filter(dc_type == "Principal").agg(F.min("site_id").alias("_main"))
                 .withColumn("_k", F.lit(1)))
    j = (sites.join(by_name, sites["province_name"] == by_name["_pn"], "left")
              .withColumn("_k", F.lit(1))
              .join(first, "_k", "left").join(plant, "_k", "left").join(main, "_k", "left"))
    matched = F.col("_pid").isNotNull()
    return j.select(
        F.col("site_id").alias("dc_id"), F.col("site_name").alias("dc_name"), dc_type.alias("dc_type"),
        F.when(matched, F.col("_pid")).otherwise(F.col("_fid")).alias("province_id"),
        F.trim(F.when(matched, F.col("_preg")).otherwise(F.col("_freg"))).alias("region"),
        F.when(F.col("site_id") == F.col("_main"), F.col("_plant")).alias("plant_id"),
        F.coalesce("lat", F.lit(0.0)).alias("lat"), F.coalesce("lon", F.lit(0.0)).alias("lon"),
        F.coalesce("pallets", F.lit(default_pallets)).cast("int").alias("pallets"),
        F.coalesce("status", F.lit("Activo")).alias("status"), matched.alias("province_matched"))


DCS_CTE = """dcs AS (
  SELECT s.site_id AS dc_id, s.site_name AS dc_name,
         upper(substr(trim(s.site_type), 1, 1)) || lower(substr(trim(s.site_type), 2)) AS dc_type,
         coalesce(p.province_id, f.province_id) AS province_id,
         trim(CASE WHEN p.province_id IS NOT NULL THEN p.region ELSE f.region END) AS region,
         CASE WHEN s.site_id = (SELECT min(site_id) FROM depots WHERE lower(trim(site_type)) <> 'planta'
                                 AND upper(substr(trim(site_type), 1, 1)) || lower(substr(trim(site_type), 2)) = 'Principal')
              THEN (SELECT min(site_id) FROM depots WHERE lower(trim(site_type)) = 'planta') END AS plant_id,
         coalesce(s.lat, 0.0) AS lat, coalesce(s.lon, 0.0) AS lon, CAST(coalesce(s.pallets, 2000) AS INTEGER) AS pallets,
         coalesce(s.status, 'Activo') AS status, p.province_id IS NOT NULL AS province_matched
  FROM depots s
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY province_name ORDER BY province_id) AS rn
             FROM provinces) WHERE rn = 1) p ON s.province_name = p.province_name
  CROSS JOIN (SELECT province_id, region FROM provinces ORDER BY province_id LIMIT 1) f
  WHERE lower(trim(s.site_type)) <> 'planta')"""

DCS_SQL = f"WITH {DCS_CTE} SELECT * FROM dcs"


# ---------------------------------------------------------------- products, channels, promotions

def product_tax_rules(tax_rules: DataFrame) -> DataFrame:
    """Distinct (brand, category, has_excise, rate) rules on normalised keys."""
    return tax_rules.select(norm("brand").alias("_tb"), norm("category").alias("_tc"),
                            F.col("has_excise").alias("_he"), F.col("excise_rate").alias("_er")).distinct()


def build_products(products: DataFrame, tax_rules: DataFrame) -> DataFrame:
    """Catalogue (one row per normalised SKU, lowest list price) joined to the excise rules.

    Identical rules collapse; conflicting rates for one (brand, category) give one row
    per distinct rate, so such a SKU appears more than once and the key includes the
    rate. Weight shares are taken over all output rows.
    """
    p = product_lookup(products)
    rules = product_tax_rules(tax_rules)
    j = p.join(rules, (norm(p["brand"]) == rules["_tb"]) & (norm(p["category"]) == rules["_tc"]), "left")
    category = F.trim("category")
    global_cat = recode(category, GLOBAL_CATEGORY)
    season = F.coalesce(F.try_element_at(
        F.create_map(*[x for k, v in CATEGORY_SEASON.items() for x in (F.lit(k), F.lit(v))]), global_cat),
        F.lit(1.0))
    out = j.select(
        F.col("sku_n").alias("sku"), "product_name", norm("brand").alias("brand_norm"),
        category.alias("category"), global_cat.alias("global_category"), "litres", "package",
        "units_per_case", F.col("list_price").cast(MONEY).alias("list_price"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        F.coalesce("_he", F.lit(False)).alias("has_excise"),
        F.coalesce("_er", F.lit(0.0)).alias("excise_rate"), F.col("_tb").isNotNull().alias("tax_matched"),
        season.cast("double").alias("season_factor"), "is_active", "sales_weight")
    return normalize_weights(out, "sales_weight", (), "weight_share").drop("sales_weight")


PRODUCTS_SQL = """
WITH prod AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, upper(trim(sku)) AS sku_n,
      row_number() OVER (PARTITION BY upper(trim(sku)) ORDER BY list_price ASC NULLS LAST,
        product_name ASC NULLS LAST, brand ASC NULLS LAST, category ASC NULLS LAST,
        flavour ASC NULLS LAST, litres ASC NULLS LAST, package ASC NULLS LAST,
        units_per_case ASC NULLS LAST, unit_cost ASC NULLS LAST, sales_weight ASC NULLS LAST,
        is_active ASC NULLS LAST, image_url ASC NULLS LAST, sku ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM products)) WHERE rn = 1),
r AS (SELECT DISTINCT upper(trim(brand)) AS tb, upper(trim(category)) AS tc, has_excise, excise_rate FROM tax_rules),
j AS (SELECT p.*, r.tb, r.has_excise AS he, r.excise_rate AS er, trim(p.category) AS cat FROM prod p
      LEFT JOIN r ON upper(trim(p.brand)) = r.tb AND upper(trim(p.category)) = r.tc),
g AS (SELECT *, CASE cat WHEN 'Gaseosas' THEN 'CSD' WHEN 'Aguas' THEN 'Water' WHEN 'Jugos' THEN 'Juice'
                        WHEN 'Energizantes' THEN 'Energy' WHEN 'Isotonicos' THEN 'Sports' WHEN 'Te Frio' THEN 'Tea'
                        WHEN 'Lacteos' THEN 'Dairy' ELSE cat END AS gc FROM j)
SELECT sku_n AS sku, product_name, upper(trim(brand)) AS brand_norm, cat AS category, gc AS global_category,
       litres, package, units_per_case, CAST(list_price AS DECIMAL(18,2)) AS list_price,
       CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost, coalesce(he, false) AS has_excise,
       coalesce(er, 0.0) AS excise_rate, tb IS NOT NULL AS tax_matched,
       CASE gc WHEN 'Energy' THEN 1.10 WHEN 'Sports' THEN 1.05 ELSE 1.0 END::DOUBLE AS season_factor, is_active,
       coalesce(sales_weight, 0) / sum(coalesce(sales_weight, 0)) OVER () AS weight_share
FROM g"""


def build_channels(rule_values: DataFrame) -> DataFrame:
    """Channels keyed in name order with normalised market share, target segments and
    the low-ticket flag."""
    ch = rule_rows(rule_values, "channel").select(F.trim("member").alias("channel_name"),
                                                 F.col("value").alias("market_share"), "label")
    low = rule_rows(rule_values, "channel_low_ticket").groupBy(F.trim("member").alias("_m")).agg(
        F.max(F.col("value") == 1).alias("_low"))
    j = ch.join(low, ch["channel_name"] == low["_m"], "left")
    j = normalize_weights(j, "market_share", (), "share_norm")
    j = sequence_numbers(j, [F.col("channel_name").asc()], "_seq")
    segments = F.coalesce(F.array_join(F.split("label", r"\|"), ", "), F.lit(""))
    return j.select(key_format("CAN-", "_seq", 2).alias("channel_key"), "channel_name", "market_share",
                    "share_norm", segments.alias("target_segments"),
                    F.coalesce("_low", F.lit(False)).alias("low_ticket"), F.lit("Activo").alias("status"))


CHANNELS_SQL = """
WITH ch AS (SELECT trim(member) AS channel_name, value AS market_share, label FROM rule_values WHERE rule = 'channel'),
low AS (SELECT trim(member) AS m, bool_or(value = 1) AS low FROM rule_values WHERE rule = 'channel_low_ticket' GROUP BY ALL)
SELECT 'CAN-' || printf('%02d', row_number() OVER (ORDER BY channel_name)) AS channel_key, channel_name, market_share,
       coalesce(market_share, 0) / sum(coalesce(market_share, 0)) OVER () AS share_norm,
       coalesce(replace(label, '|', ', '), '') AS target_segments, coalesce(low.low, false) AS low_ticket,
       'Activo' AS status
FROM ch LEFT JOIN low ON ch.channel_name = low.m"""


def build_promotions(rule_values: DataFrame) -> DataFrame:
    """The no-promotion member, then one row per promotion with factor, usage probability
    and a description."""
    spark = rule_values.sparkSession
    promo = rule_rows(rule_values, "promotion").select("member", "value", "label")
    use = rule_rows(rule_values, "promotion_use").groupBy(F.col("member").alias("_m")).agg(
        F.max("value").alias("_use"))
    j = promo.join(use, promo["member"] == use["_m"], "left")
    desc = F.format_string("Promoción '%s' con impacto estimado de %s%% sobre la venta base", F.col("member"),
                           F.format_string("%.1f", F.col("value") * 100))
    rows = j.select(F.col("label").alias("promo_id"), F.col("member").alias("promo_name"),
                    desc.alias("description"), (F.lit(1.0) + F.col("value")).alias("sales_factor"),
                    (F.col("_use") / 100).alias("use_probability"), F.lit(True).alias("is_active"))
    none = spark.createDataFrame(
        [(NO_PROMOTION[0], NO_PROMOTION[1], NO_PROMOTION[2], 1.0, 0.0, True)],
        "promo_id string, promo_name string, description string, sales_factor double, "
        "use_probability double, is_active boolean")
    # A small fixed table: one task keeps its order, also once it is stored.
    return none.unionByName(rows).coalesce(1).sortWithinPartitions(F.col("promo_id") != NO_PROMOTION[0], "promo_id")


PROMOTIONS_SQL = """
SELECT 'PROM-000' AS promo_id, 'Sin Promoción' AS promo_name,
       'Venta regular sin descuento ni incentivo promocional' AS description, 1.0::DOUBLE AS sales_factor,
       0.0::DOUBLE AS use_probability, true AS is_active
UNION ALL
SELECT p.label, p.member, 'Promoción ''' || p.member || ''' con impacto estimado de ' || printf('%.1f', p.value * 100)
       || '% sobre la venta base', 1.0 + p.value, u.v / 100, true
FROM (SELECT * FROM rule_values WHERE rule = 'promotion') p
LEFT JOIN (SELECT member, max(value) AS v FROM rule_values WHERE rule = 'promotion_use' GROUP BY ALL) u
  ON p.member = u.member"""


def build_clusters(rule_values: DataFrame) -> DataFrame:
    """Cluster ids, names and priorities from the cluster rule rows; a repeated id fails."""
    c = rule_rows(rule_values, "cluster").select(F.trim("member").try_cast("int").alias("_id"), "label", "value")
    c = c.filter(F.col("_id").isNotNull())
    dup = F.count(F.lit(1)).over(Window.partitionBy("_id"))
    checked = c.withColumn("_n", dup)
    cid = F.when(F.col("_n") > 1, F.raise_error(F.lit("cluster id appears twice"))).otherwise(F.col("_id"))
    return checked.select(cid.cast("tinyint").alias("cluster_id"), F.trim("label").alias("cluster_name"),
                          F.col("value").cast("int").cast("tinyint").alias("priority"))


CLUSTERS_SQL = """
SELECT CAST(TRY_CAST(trim(member) AS INTEGER) AS TINYINT) AS cluster_id, trim(label) AS cluster_name,
       CAST(CAST(value AS INTEGER) AS TINYINT) AS priority
FROM rule_values WHERE rule = 'cluster' AND TRY_CAST(trim(member) AS INTEGER) IS NOT NULL"""


# ---------------------------------------------------------------- customers

def build_customers(customers: DataFrame, provinces: DataFrame, rule_values: DataFrame,
                    clusters: DataFrame) -> DataFrame:
    """Current customer versions keyed by id, with province, channel, segment and cluster
    allocated repeatably where missing.

    Allocation joins each customer to the small bound tables of its decision (provinces
    by weight, channels by share, segments by the channel's mix), so the customer table
    is scanned and shuffled once for the dedup and once for the gap-free keys.
    """
    cur = latest_per_key(customers, ["customer_id"], "updated_at")
    # Province: keep a known one, else allocate by province weight.
    known = provinces.select(F.col("province_id").alias("_kp")).distinct()
    cur = cur.withColumn("_pn", norm("province_id"))
    cur = cur.join(known, cur["_pn"] == known["_kp"], "left")
    prov_bounds = cumulative_bounds(provinces.select(F.col("province_id").alias("member"), "weight"),
                                    "member", "weight")
    cur = assign_weighted(cur, prov_bounds, u("customer_id", "prov"), "member", "_palloc")
    cur = cur.withColumn("province_id", F.coalesce("_kp", "_palloc"))
    # Channel: the master member matching the raw name; null allocated by share.
    ch = rule_rows(rule_values, "channel")
    master = ch.select(F.trim("member").alias("_cm"), fold("member").alias("_ck")).distinct()
    cur = cur.join(master, fold(cur["channel"]) == master["_ck"], "left")
    ch_bounds = cumulative_bounds(ch.select(F.trim("member").alias("member"), "value"), "member", "value")
    cur = assign_weighted(cur, ch_bounds, u("customer_id", "chan"), "member", "_calloc")
    channel = (F.when(F.col("channel").isNull(), F.col("_calloc"))
                .when(F.col("_cm").isNotNull(), F.col("_cm")).otherwise(F.col("channel")))
    matched = F.col("channel").isNull() | F.col("_cm").isNotNull()
    cur = cur.withColumn("channel_matched", matched).withColumn("channel", channel)
    # Segment: given, else from the channel's segment mix, else E.
    mix = rule_rows(rule_values, "segment_mix").withColumn("_gk", fold("group_key"))
    seg_bounds = cumulative_bounds(mix, "member", "value", by=["_gk"])
    cur = assign_weighted(cur, seg_bounds, u("customer_id", "seg"), "member", "_salloc",
                          on=[(fold("channel"), "_gk")])
    cur = cur.withColumn("segment", F.coalesce("segment", "_salloc", F.lit("E")))
    # Cluster: given, else by segment class and draw.
    draw = u("customer_id", "clu")
    alloc = (F.when(~F.col("channel_matched"), F.lit(4))
              .when(F.col("segment").isin(*PREMIUM_SEGMENTS), F.when(draw < 0.6, 1).otherwise(2))
              .otherwise(F.when(draw < 0.7, 3).otherwise(4)))
    cur = cur.withColumn("cluster_id", F.coalesce(F.col("cluster_id").cast("int"), alloc).cast("tinyint"))
    names = clusters.select(F.col("cluster_id").alias("_cl"), "cluster_name")
    cur = cur.join(names, cur["cluster_id"] == names["_cl"], "left")
    cur = sequence_numbers(cur, [F.col("customer_id").asc()], "_seq")
    return cur.select(key_format("CLI-", "_seq", 6).alias("customer_key"), "customer_id", "customer_name",
                      "province_id", "channel", "channel_matched", "segment", "cluster_id", "cluster_name",
                      "signup_date", F.year("signup_date").cast("smallint").alias("signup_year"),
                      "is_active", "lat", "lon")


CUSTOMERS_SQL = f"""
WITH cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
              ORDER BY updated_at DESC) AS rn FROM customers) WHERE rn = 1),
pw AS (SELECT 'all' AS g, province_id AS member, weight AS value FROM provinces),
{_bounds_sql('pb', 'pw', 'g')},
cw AS (SELECT 'all' AS g, trim(member) AS member, value FROM rule_values WHERE rule = 'channel'),
{_bounds_sql('cb', 'cw', 'g')},
sw AS (SELECT lower(trim(group_key)) AS gk, member, value FROM rule_values WHERE rule = 'segment_mix'),
{_bounds_sql('sb', 'sw', 'gk')},
cm AS (SELECT DISTINCT trim(member) AS cm, lower(trim(member)) AS ck FROM rule_values WHERE rule = 'channel'),
cl AS (SELECT CAST(TRY_CAST(trim(member) AS INTEGER) AS TINYINT) AS cluster_id, trim(label) AS cluster_name
       FROM rule_values WHERE rule = 'cluster' AND TRY_CAST(trim(member) AS INTEGER) IS NOT NULL),
a AS (SELECT cc.*, {_u_sql('cc.customer_id', 'prov')} AS up, {_u_sql('cc.customer_id', 'chan')} AS uc,
             {_u_sql('cc.customer_id', 'seg')} AS us, {_u_sql('cc.customer_id', 'clu')} AS ul,
             kp.province_id AS kp, cm.cm FROM cc
      LEFT JOIN (SELECT DISTINCT province_id FROM provinces) kp ON upper(trim(cc.province_id)) = kp.province_id
      LEFT JOIN cm ON lower(trim(cc.channel)) = cm.ck),
b AS (SELECT a.* EXCLUDE (province_id, channel),
             coalesce(kp, {_alloc_sql('a.up', 'pb', 'true')}) AS province_id,
             CASE WHEN a.channel IS NULL THEN {_alloc_sql('a.uc', 'cb', 'true')}
                  WHEN cm IS NOT NULL THEN cm ELSE a.channel END AS channel,
             a.channel IS NULL OR cm IS NOT NULL AS channel_matched FROM a),
c AS (SELECT b.* EXCLUDE (segment),
             coalesce(b.segment, {_alloc_sql('b.us', 'sb', 'b.g = lower(trim(b.channel))')}, 'E') AS segment
      FROM b),
d AS (SELECT c.* EXCLUDE (cluster_id),
             CAST(coalesce(CAST(c.cluster_id AS INTEGER),
                  CASE WHEN NOT channel_matched THEN 4
                       WHEN segment IN ('A', 'B') THEN CASE WHEN ul < 0.6 THEN 1 ELSE 2 END
                       ELSE CASE WHEN ul < 0.7 THEN 3 ELSE 4 END END) AS TINYINT) AS cluster_id FROM c)
SELECT 'CLI-' || printf('%06d', row_number() OVER (ORDER BY customer_id)) AS customer_key, customer_id,
       customer_name, province_id, channel, channel_matched, segment, d.cluster_id, cl.cluster_name,
       signup_date, CAST(year(signup_date) AS SMALLINT) AS signup_year, is_active, lat, lon
FROM d LEFT JOIN cl ON d.cluster_id = cl.cluster_id"""


# ---------------------------------------------------------------- employees and sellers

def build_employees(staff: DataFrame, departments: DataFrame, positions: DataFrame, dcs: DataFrame,
                    provinces: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The roster deduplicated and linked to department, position and a distribution centre.

    A missing or unknown centre is drawn from the centres of the home province's region
    with a pool join on (region, index); without one, the main centre is used.
    """
    roster = first_per_key(staff.distinct(), ["employee_id"],
                           [F.col("hire_date").desc_nulls_last(), F.col("full_name").desc()])
    deps = departments.select(F.lower("dept_code").alias("_dk"), "dept_key")
    e = roster.withColumn("_dn", F.lower(F.regexp_replace(F.trim("department"), " ", "_")))
    e = e.join(deps, e["_dn"] == deps["_dk"], "left")
    pos = first_per_key(positions.select("dept_key", fold("title").alias("_pt"), "position_key")
                        .withColumnRenamed("dept_key", "_pd"), ["_pd", "_pt"], [F.col("position_key").asc()])
    e = e.join(pos, (e["dept_key"] == pos["_pd"]) & (fold(e["title"]) == pos["_pt"]), "left")
    known = dcs.select(F.col("dc_id").alias("_kd"))
    e = e.join(known, e["dc_id"] == known["_kd"], "left")
    home = provinces.select(F.col("province_id").alias("_hp"), fold("region").alias("_hreg"))
    e = e.join(home, e["home_province_id"] == home["_hp"], "left")
    pool = dcs.select(fold("region").alias("_reg"), "dc_id")
    e = assign_from_pool(e, pool, [F.col("_hreg")], ["_reg"], "dc_id", u("employee_id", "dc"), "_drawn")
    main = (dcs.filter(F.col("dc_type") == "Principal").agg(F.min("dc_id").alias("_main"))
               .withColumn("_k", F.lit(1)))
    e = e.withColumn("_k", F.lit(1)).join(main, "_k", "left")
    dc = F.coalesce(F.col("_kd"), F.col("_drawn"), F.col("_main"))
    return e.select("employee_id", "full_name", "dept_key", "position_key", F.trim("title").alias("title"),
                    dc.alias("dc_id"), "home_province_id", "hire_date",
                    tenure_years("hire_date", as_of).alias("tenure_years"),
                    F.col("monthly_salary").cast(MONEY).alias("monthly_salary"),
                    capitalize_first("status").alias("status"), "contract_type")


def _profiles(rule_values: DataFrame) -> DataFrame:
    """Seller profiles: focus, target, commission, visits and manager flag per profile."""
    def val(rule, name, dtype="double"):
        return rule_rows(rule_values, rule).groupBy(F.col("member").alias("profile")).agg(
            F.max("value").cast(dtype).alias(name))
    base = rule_rows(rule_values, "seller_focus").groupBy(F.col("member").alias("profile")).agg(
        F.max("label").alias("focus"))
    for rule, name, dtype in (("seller_target", "monthly_target", MONEY),
                              ("seller_commission", "commission", "double"),
                              ("seller_visits", "visits_per_day", "int"),
                              ("seller_is_manager", "_mgr", "double")):
        base = base.join(val(rule, name, dtype), "profile", "left")
    return base.withColumn("is_manager", F.coalesce(F.col("_mgr") == 1, F.lit(False))).drop("_mgr")


def match_profiles(titles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile of each distinct title: exact (ignoring case), else the first profile by name
    contained in the title, else the pre-sales or promoter fallback.

    Works on distinct titles only: the containment test is a join between two small
    sets, and its result is joined back to sellers by title.
    """
    t = titles.select("title").distinct().filter(F.col("title").isNotNull())
    p = profiles.select(F.col("profile").alias("_p"))
    cand = t.join(p, F.lower(t["title"]).contains(F.lower(p["_p"])), "left")
    tier = F.when(F.lower("title") == F.lower("_p"), 0).when(F.col("_p").isNotNull(), 1)
    best = (cand.withColumn("_tier", tier)
                .groupBy("title").agg(F.min_by("_p", F.struct(F.col("_tier"), F.col("_p"))).alias("_best")))
    fallback = F.when(F.lower("title").contains(PRESALE_PROFILE.split()[0].lower()),
                      F.lit(PRESALE_PROFILE)).otherwise(F.lit(PROMOTER_PROFILE))
    return best.select("title", F.coalesce("_best", fallback).alias("profile"))


def build_sellers(employees: DataFrame, positions: DataFrame, rule_values: DataFrame) -> DataFrame:
    """Active commercial staff with their sales profile and, for non-managers, a manager
    drawn from the managers of their own centre."""
    commercial = positions.filter(F.col("is_commercial")).select(F.col("position_key").alias("_pk"))
    s = employees.filter(F.col("status") == "Activo").join(
        commercial, employees["position_key"] == commercial["_pk"], "left_semi")
    prof = _profiles(rule_values)
    titles = match_profiles(s, prof)
    s = s.join(titles, "title", "left").join(prof, "profile", "left")
    s = s.withColumn("_pool", F.coalesce(contains_any("title", MANAGER_KEYWORDS, ignore_case=True),
                                         F.lit(False)))
    pool = s.filter(F.col("_pool")).select("dc_id", F.col("employee_id").alias("_mid"))
    s = assign_from_pool(s, pool, [F.col("dc_id")], ["dc_id"], "_mid", u("employee_id", "mgr"), "_manager")
    return s.select(
        F.col("employee_id").alias("seller_id"), "dc_id", "title", "profile", "focus", "monthly_target",
        "commission", F.when(F.col("_pool"), F.lit(0)).otherwise(F.col("visits_per_day")).cast("int")
        .alias("visits_per_day"), "is_manager",
        F.when(F.col("_pool"), F.lit(None)).otherwise(F.col("_manager")).alias("manager_id"))


# ---------------------------------------------------------------- fleet

def is_main_centre(dc_type: Column, dc_id: Column) -> Column:
    return F.upper(dc_type).contains("PRINCIPAL") | dc_id.contains("PRIN")


def build_vehicles(fleet: DataFrame, dcs: DataFrame, rule_values: DataFrame,
                   model_year: int = MODEL_YEAR) -> DataFrame:
    """The fleet with missing models allocated by centre class, specifications, age and
    expected mileage."""
    c = dcs.select(F.col("dc_id").alias("_d"), is_main_centre(F.col("dc_type"), F.col("dc_id")).alias("_main"))
    v = fleet.join(c, fleet["dc_id"] == c["_d"], "left")
    # Only a known main centre counts as main; unknown centres are regional.
    cls = F.when(F.coalesce(F.col("_main"), F.lit(False)), "main").otherwise("regional")
    v = v.withColumn("_cls", cls)
    mix = rule_rows(rule_values, "model_mix").withColumn("_gk", F.trim("group_key"))
    bounds = cumulative_bounds(mix, "member", "value", by=["_gk"])
    v = assign_weighted(v, bounds, u("vehicle_id", "model"), "member", "_alloc", on=[(F.col("_cls"), "_gk")])
    v = (v.withColumn("model_allocated", F.col("model").isNull())
          .withColumn("model", F.coalesce(F.trim("model"), F.col("_alloc"))))
    specs = rule_rows(rule_values, "vehicle_model").groupBy(F.col("member").alias("_mm")).agg(
        F.max("group_key").alias("vehicle_type"))
    for rule, name in (("model_tonnes", "tonnes"), ("model_m3", "m3"),
                       ("model_km_per_litre", "km_per_litre"), ("model_daily_cost", "daily_cost"),
                       ("model_depreciation", "depreciation")):
        specs = specs.join(rule_rows(rule_values, rule).groupBy(F.col("member").alias("_mm"))
                           .agg(F.max("value").alias(name)), "_mm", "full")
    v = v.join(specs, v["model"] == specs["_mm"], "left")
    age = F.greatest(F.lit(model_year) - F.col("build_year"), F.lit(0)).cast("int")
    return v.select("vehicle_id", "plate", "dc_id", "model", "model_allocated", "vehicle_type", "tonnes", "m3",
                    "km_per_litre", "daily_cost", "depreciation", capitalize_first("status").alias("status"),
                    "build_year", age.alias("age_years"), (age * KM_PER_YEAR).cast("bigint").alias("expected_km"),
                    "odometer_km", "has_gps", F.col("purchase_value").cast(MONEY).alias("purchase_value"))


def route_quota(dcs: DataFrame, depots: DataFrame, vehicles: DataFrame, sellers: DataFrame) -> DataFrame:
    """Routes to plan per centre: max(10, min(2 x working vehicles, cap)), cap from the raw
    pallet capacity (pallets / 50, at least 10; 10000 when unknown); uncovered centres
    (no working vehicle or no active seller) get none."""
    wv = vehicles.filter(F.col("status") == "Operativo").groupBy(F.col("dc_id").alias("_v")).agg(
        F.count(F.lit(1)).alias("working_vehicles"))
    sv = sellers.groupBy(F.col("dc_id").alias("_s")).agg(F.count(F.lit(1)).alias("active_sellers"))
    raw = depots.select(F.col("site_id").alias("_r"), F.col("pallets").alias("_raw_pallets"))
    j = (dcs.select("dc_id").join(wv, F.col("dc_id") == wv["_v"], "left")
            .join(sv, F.col("dc_id") == sv["_s"], "left").join(raw, F.col("dc_id") == raw["_r"], "left"))
    wvc = F.coalesce("working_vehicles", F.lit(0)).cast("bigint")
    svc = F.coalesce("active_sellers", F.lit(0)).cast("bigint")
    covered = (wvc >= 1) & (svc >= 1)
    cap = F.when(F.col("_raw_pallets").isNull(), F.lit(UNBOUNDED_CAP)).otherwise(
        F.greatest(F.floor(F.col("_raw_pallets") / PALLETS_PER_ROUTE), F.lit(ROUTE_FLOOR))).cast("int")
    count = F.when(covered, F.greatest(F.lit(ROUTE_FLOOR), F.least(ROUTES_PER_VEHICLE * wvc, cap))).cast("int")
    return j.select("dc_id", wvc.alias("working_vehicles"), svc.alias("active_sellers"), covered.alias("covered"),
                    cap.alias("cap"), count.alias("route_count"))


def build_routes(quota: DataFrame, dcs: DataFrame, provinces: DataFrame, vehicles: DataFrame,
                 sellers: DataFrame, detour: float = DETOUR) -> DataFrame:
    """Route slots per covered centre, each with a working vehicle and a seller of the
    centre and a destination province of its region, plus distance, speed class, hours,
    visit frequency and toll. Slot picks are pool joins on (centre, index)."""
    spark = quota.sparkSession
    slots = expand(quota.filter(F.col("covered")), "route_count", out="slot")
    c = dcs.select(F.col("dc_id").alias("_c"), "region", F.col("lat").alias("_clat"),
                   F.col("lon").alias("_clon"))
    r = slots.select("dc_id", "slot").join(c, F.col("dc_id") == c["_c"], "left").drop("_c")
    r = sequence_numbers(r, [F.col("dc_id").asc(), F.col("slot").asc()], "_seq")
    r = r.withColumn("route_id", key_format("RUT-", "_seq", 5))
    working = vehicles.filter(F.col("status") == "Operativo").select("dc_id", "vehicle_id")
    regions = provinces.select(fold("region").alias("_pr")).distinct().withColumn("_has", F.lit(True))
    r = r.join(regions, fold(r["region"]) == regions["_pr"], "left")
    r = r.withColumn("_dest", F.when(F.col("_has"), fold("region")).otherwise(F.lit("*")))
    destinations = provinces.select(fold("region").alias("_grp"), "province_id").unionByName(
        provinces.select(F.lit("*").alias("_grp"), "province_id"))
    # The three picks share one numbering pass over their stacked pools.
    r = assign_from_pools(r, [
        (working, F.col("dc_id"), "dc_id", "vehicle_id", u("route_id", "veh"), "vehicle_id"),
        (sellers.select("dc_id", "seller_id"), F.col("dc_id"), "dc_id", "seller_id", u("route_id", "sel"),
         "seller_id"),
        (destinations, F.col("_dest"), "_grp", "province_id", u("route_id", "prov"), "province_id")])
    p = provinces.select(F.col("province_id").alias("_p"), F.col("province_name").alias("_pname"),
                         F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
    r = r.join(p, r["province_id"] == p["_p"], "left")
    raw_km = geodesic_km("_clat", "_clon", "_plat", "_plon") * F.lit(detour)
    km = F.round(F.greatest(raw_km, F.lit(5.0)).cast("decimal(20,10)"), 2).cast("double")
    r = r.withColumn("km", km)
    speed = (F.when((F.col("km") < 25) & (fold("region") == DENSE_REGION), 20).when(F.col("km") < 50, 30)
              .when(F.col("km") < 150, 50).otherwise(70))
    r = r.withColumn("speed_kmh", speed.cast("int"))
    r = r.withColumn("hours", F.round((F.col("km") / F.col("speed_kmh")).cast("decimal(20,10)"), 2).cast("double"))
    freq = _ordered_bounds(_literal_weights(spark, FREQUENCY_MIX))
    toll = _ordered_bounds(_literal_weights(spark, TOLL_MIX))
    r = assign_weighted(r, freq.drop("ord"), u("route_id", "freq"), "member", "frequency")
    r = assign_weighted(r, toll.drop("ord"), u("route_id", "toll"), "member", "_toll")
    name = F.concat(F.lit("Ruta "), F.upper(F.substring(F.trim("region"), 1, 3)), F.lit("-"),
                    F.format_string("%04d", "slot"), F.lit("-"), F.coalesce("_pname", F.lit("")))
    return r.select("route_id", name.alias("route_name"), "dc_id", "province_id", "vehicle_id", "seller_id",
                    "km", "speed_kmh", "hours", "frequency", F.col("_toll").cast(MONEY).alias("toll"))


# ---------------------------------------------------------------- reference SQL of the staff and fleet tables

EMPLOYEES_CTE = f"""{POSITIONS_CTE}, {DCS_CTE},
roster AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
             ORDER BY hire_date DESC NULLS LAST, full_name DESC) AS rn FROM (SELECT DISTINCT * FROM staff)) WHERE rn = 1),
posk AS (SELECT dept_key AS pd, lower(trim(title)) AS pt, min(position_key) AS position_key FROM pos GROUP BY ALL),
dcr AS (SELECT dc_id, lower(trim(region)) AS reg,
               row_number() OVER (PARTITION BY lower(trim(region)) ORDER BY dc_id) - 1 AS idx,
               count(*) OVER (PARTITION BY lower(trim(region))) AS n FROM dcs),
ee AS (SELECT r.*, dep.dept_key, posk.position_key, kd.dc_id AS kd, lower(trim(p.region)) AS hreg,
              {_u_sql('r.employee_id', 'dc')} AS u
       FROM roster r
       LEFT JOIN dep ON lower(replace(trim(r.department), ' ', '_')) = lower(dep.dept_code)
       LEFT JOIN posk ON posk.pd = dep.dept_key AND posk.pt = lower(trim(r.title))
       LEFT JOIN (SELECT dc_id FROM dcs) kd ON r.dc_id = kd.dc_id
       LEFT JOIN provinces p ON r.home_province_id = p.province_id),
emp AS (SELECT employee_id, full_name, dept_key, position_key, trim(title) AS title,
               coalesce(kd, (SELECT d.dc_id FROM dcr d WHERE d.reg = ee.hreg AND d.idx = floor(ee.u * d.n)),
                        (SELECT min(dc_id) FROM dcs WHERE dc_type = 'Principal')) AS dc_id,
               home_province_id, hire_date,
               CAST(floor(CAST(DATE '2025-12-31' - hire_date AS DOUBLE) / 365) AS INTEGER) AS tenure_years,
               CAST(monthly_salary AS DECIMAL(18,2)) AS monthly_salary,
               upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) AS status, contract_type
        FROM ee)"""

EMPLOYEES_SQL = f"WITH {EMPLOYEES_CTE} SELECT * FROM emp"

SELLERS_CTE = f"""{EMPLOYEES_CTE},
prof AS (SELECT f.profile, f.focus, t.v AS monthly_target, c.v AS commission, v.v AS visits_per_day,
                coalesce(m.v = 1, false) AS is_manager
         FROM (SELECT member AS profile, max(label) AS focus FROM rule_values WHERE rule = 'seller_focus' GROUP BY ALL) f
         LEFT JOIN (SELECT member, CAST(max(value) AS DECIMAL(18,2)) AS v FROM rule_values
                    WHERE rule = 'seller_target' GROUP BY ALL) t ON t.member = f.profile
         LEFT JOIN (SELECT member, max(value) AS v FROM rule_values WHERE rule = 'seller_commission' GROUP BY ALL) c
           ON c.member = f.profile
         LEFT JOIN (SELECT member, CAST(max(value) AS INTEGER) AS v FROM rule_values
                    WHERE rule = 'seller_visits' GROUP BY ALL) v ON v.member = f.profile
         LEFT JOIN (SELECT member, max(value) AS v FROM rule_values WHERE rule = 'seller_is_manager' GROUP BY ALL) m
           ON m.member = f.profile),
s0 AS (SELECT e.* FROM emp e JOIN pos ON e.position_key = pos.position_key
       WHERE e.status = 'Activo' AND pos.is_commercial),
tt AS (SELECT DISTINCT title FROM s0 WHERE title IS NOT NULL),
best AS (SELECT tt.title, first(p.profile ORDER BY CASE WHEN lower(tt.title) = lower(p.profile) THEN 0 ELSE 1 END,
                p.profile) AS profile
         FROM tt JOIN prof p ON contains(lower(tt.title), lower(p.profile)) GROUP BY tt.title),
s1 AS (SELECT s0.*, coalesce(best.profile, CASE WHEN contains(lower(s0.title), 'vendedor') THEN 'Vendedor Preventa'
                                             ELSE 'Promotor' END) AS profile,
              contains(lower(s0.title), 'gerente') OR contains(lower(s0.title), 'supervisor') AS pool,
              {_u_sql('s0.employee_id', 'mgr')} AS um
       FROM s0 LEFT JOIN best ON s0.title = best.title),
mp AS (SELECT dc_id, employee_id AS mid, row_number() OVER (PARTITION BY dc_id ORDER BY employee_id) - 1 AS idx,
              count(*) OVER (PARTITION BY dc_id) AS n FROM s1 WHERE pool),
sel AS (SELECT s1.employee_id AS seller_id, s1.dc_id, s1.title, s1.profile, prof.focus, prof.monthly_target,
               prof.commission, CAST(CASE WHEN s1.pool THEN 0 ELSE prof.visits_per_day END AS INTEGER) AS visits_per_day,
               prof.is_manager,
               CASE WHEN s1.pool THEN NULL ELSE (SELECT mp.mid FROM mp WHERE mp.dc_id = s1.dc_id
                                                  AND mp.idx = floor(s1.um * mp.n)) END AS manager_id
        FROM s1 LEFT JOIN prof ON s1.profile = prof.profile)"""

SELLERS_SQL = f"WITH {SELLERS_CTE} SELECT * FROM sel"

VEHICLES_CTE = f"""{DCS_CTE},
mix AS (SELECT trim(group_key) AS gk, member, value FROM rule_values WHERE rule = 'model_mix'),
{_bounds_sql('mb', 'mix', 'gk')},
vc AS (SELECT f.*, CASE WHEN d.dc_id IS NOT NULL AND (contains(upper(d.dc_type), 'PRINCIPAL') OR contains(d.dc_id, 'PRIN'))
                        THEN 'main' ELSE 'regional' END AS cls, {_u_sql('f.vehicle_id', 'model')} AS u
       FROM fleet f LEFT JOIN dcs d ON f.dc_id = d.dc_id),
vm AS (SELECT vc.*, coalesce(trim(vc.model), {_alloc_sql('vc.u', 'mb', 'b.g = vc.cls')}) AS m,
              vc.model IS NULL AS model_allocated FROM vc),
veh AS (SELECT vehicle_id, plate, dc_id, m AS model, model_allocated,
               (SELECT max(group_key) FROM rule_values r WHERE r.rule = 'vehicle_model' AND r.member = m) AS vehicle_type,
               (SELECT max(value) FROM rule_values r WHERE r.rule = 'model_tonnes' AND r.member = m) AS tonnes,
               (SELECT max(value) FROM rule_values r WHERE r.rule = 'model_m3' AND r.member = m) AS m3,
               (SELECT max(value) FROM rule_values r WHERE r.rule = 'model_km_per_litre' AND r.member = m) AS km_per_litre,
               (SELECT max(value) FROM rule_values r WHERE r.rule = 'model_daily_cost' AND r.member = m) AS daily_cost,
               (SELECT max(value) FROM rule_values r WHERE r.rule = 'model_depreciation' AND r.member = m) AS depreciation,
               upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) AS status, build_year,
               CAST(greatest(2025 - CAST(build_year AS INTEGER), 0) AS INTEGER) AS age_years,
               CAST(greatest(2025 - CAST(build_year AS INTEGER), 0) * 20000 AS BIGINT) AS expected_km, odometer_km, has_gps,
               CAST(purchase_value AS DECIMAL(18,2)) AS purchase_value FROM vm)"""

VEHICLES_SQL = f"WITH {VEHICLES_CTE} SELECT * FROM veh"

ROUTE_QUOTA_SQL = f"""
WITH {SELLERS_CTE},
mix AS (SELECT trim(group_key) AS gk, member, value FROM rule_values WHERE rule = 'model_mix'),
{_bounds_sql('mb', 'mix', 'gk')},
vc AS (SELECT f.*, CASE WHEN d.dc_id IS NOT NULL AND (contains(upper(d.dc_type), 'PRINCIPAL') OR contains(d.dc_id, 'PRIN'))
                        THEN 'main' ELSE 'regional' END AS cls FROM fleet f LEFT JOIN dcs d ON f.dc_id = d.dc_id),
wv AS (SELECT dc_id, count(*) AS n FROM vc
       WHERE upper(substr(trim(status), 1, 1)) || lower(substr(trim(status), 2)) = 'Operativo' GROUP BY ALL),
sv AS (SELECT dc_id, count(*) AS n FROM sel GROUP BY ALL),
q AS (SELECT d.dc_id, CAST(coalesce(wv.n, 0) AS BIGINT) AS working_vehicles, CAST(coalesce(sv.n, 0) AS BIGINT) AS active_sellers,
             CAST(CASE WHEN r.pallets IS NULL THEN 10000 ELSE greatest(floor(r.pallets / 50), 10) END AS INTEGER) AS cap
      FROM dcs d LEFT JOIN wv ON wv.dc_id = d.dc_id LEFT JOIN sv ON sv.dc_id = d.dc_id
      LEFT JOIN depots r ON r.site_id = d.dc_id)
SELECT dc_id, working_vehicles, active_sellers, working_vehicles >= 1 AND active_sellers >= 1 AS covered, cap,
       CAST(CASE WHEN working_vehicles >= 1 AND active_sellers >= 1
                 THEN greatest(10, least(2 * working_vehicles, cap)) END AS INTEGER) AS route_count
FROM q"""


# ---------------------------------------------------------------- jobs

def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the stored copy, so a
    parent dimension used by several builders is computed once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_dimensions(t: Tables) -> dict[str, DataFrame]:
    """Parent dimensions built once from the inputs, for jobs that need several of them."""
    if "parent_dimensions" in t.__dict__:
        return t.__dict__["parent_dimensions"]
    deps = materialize(build_departments(t.org_units))
    pos = materialize(build_positions(t.org_units, deps))
    dcs = materialize(build_dcs(t.depots, t.provinces))
    emp = materialize(build_employees(t.staff, deps, pos, dcs, t.provinces))
    t.__dict__["parent_dimensions"] = {"departments": deps, "positions": pos, "dcs": dcs, "employees": emp}
    return t.__dict__["parent_dimensions"]


def run_build_calendar(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily calendar with date parts, fiscal periods, day flags, holidays and factors."""
    return store(spark, build_calendar(spark, Tables(spark, root).holidays), "calendar", dataset_output(spark, root, out))


def run_build_geography(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Provinces keyed in id order, with weight share, density and a socio-economic tier
    allocated from the region's tier mix (the fallback region's mix when it has none)."""
    t = Tables(spark, root)
    return store(spark, build_geography(t.provinces, t.rule_values), "geography", dataset_output(spark, root, out))


def run_build_warehouses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the plant rows of the depots and one warehouse per plant, keyed and placed at the
    plant."""
    t = Tables(spark, root)
    store(spark, plants(t.depots), "plants", dataset_output(spark, root, out))
    return store(spark, build_warehouses(t.depots), "warehouses", dataset_output(spark, root, out))


def run_build_departments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Departments keyed in code order, typed and levelled by keyword rules."""
    return store(spark, build_departments(Tables(spark, root).org_units), "departments", dataset_output(spark, root, out))


def run_build_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One position per role of a known department, keyed in (department, role) order."""
    t = Tables(spark, root)
    return store(spark, build_positions(t.org_units, build_departments(t.org_units)), "positions", dataset_output(spark, root, out))


def run_build_dcs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the centre table and the sites whose province name did not match."""
    t = Tables(spark, root)
    dcs = store(spark, build_dcs(t.depots, t.provinces), "dcs", dataset_output(spark, root, out))
    store(spark, dcs.filter(~F.col("province_matched")), "dcs_unmatched_province", dataset_output(spark, root, out))
    return dcs


def run_build_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the product table and the excise exceptions (unmatched or conflicting)."""
    from starforge.plans.quality import excise_audit
    t = Tables(spark, root)
    store(spark, excise_audit(t.products, t.tax_rules).filter(F.col("status") != "matched"),
          "product_tax_exceptions", dataset_output(spark, root, out))
    return store(spark, build_products(t.products, t.tax_rules), "products", dataset_output(spark, root, out))


def run_build_channels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Channels keyed in name order with normalised market share, target segments and the
    low-ticket flag."""
    return store(spark, build_channels(Tables(spark, root).rule_values), "channels", dataset_output(spark, root, out))


def run_build_promotions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The no-promotion member, then one row per promotion with factor, usage probability and a
    description."""
    return store(spark, build_promotions(Tables(spark, root).rule_values), "promotions", dataset_output(spark, root, out))


def run_build_clusters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cluster ids, names and priorities from the cluster rule rows; a repeated id fails."""
    return store(spark, build_clusters(Tables(spark, root).rule_values), "clusters", dataset_output(spark, root, out))


def run_build_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current customer versions keyed by id, with province, channel, segment and cluster
    allocated repeatably where missing."""
    t = Tables(spark, root)
    dim = build_customers(t.customers, t.provinces, t.rule_values, build_clusters(t.rule_values))
    return store(spark, dim, "customers", dataset_output(spark, root, out))


def run_build_employees(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the employee dimension: the roster deduplicated and linked to department, position
    and a distribution centre."""
    t = Tables(spark, root)
    return store(spark, parent_dimensions(t)["employees"], "employees", dataset_output(spark, root, out))


def sellers_of(t: Tables) -> DataFrame:
    d = parent_dimensions(t)
    return materialize(build_sellers(d["employees"], d["positions"], t.rule_values))


def run_build_sellers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the seller dimension: active commercial staff with their sales profile and a
    manager from their own centre."""
    return store(spark, sellers_of(Tables(spark, root)), "sellers", dataset_output(spark, root, out))


def vehicles_of(t: Tables) -> DataFrame:
    return materialize(build_vehicles(t.fleet, parent_dimensions(t)["dcs"], t.rule_values))


def run_build_vehicles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the vehicle dimension: the fleet with missing models allocated by centre class,
    specifications, age and expected mileage."""
    return store(spark, vehicles_of(Tables(spark, root)), "vehicles", dataset_output(spark, root, out))


def run_route_quota(spark: SparkSession, root: str) -> DataFrame:
    """Routes to plan per centre: max(10, min(2 x working vehicles, cap)), cap from the raw
    pallet capacity (pallets / 50, at least 10; 10000 when unknown); uncovered centres (no
    working vehicle or no active seller) get none."""
    t = Tables(spark, root)
    return route_quota(parent_dimensions(t)["dcs"], t.depots, vehicles_of(t), sellers_of(t))


def run_build_routes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the route dimension: route slots per covered centre with vehicle, seller,
    destination province, distance, speed class, hours, frequency and toll."""
    t = Tables(spark, root)
    dcs = parent_dimensions(t)["dcs"]
    vehicles, sellers = vehicles_of(t), sellers_of(t)
    quota = materialize(route_quota(dcs, t.depots, vehicles, sellers))
    return store(spark, build_routes(quota, dcs, t.provinces, vehicles, sellers), "routes", dataset_output(spark, root, out))
