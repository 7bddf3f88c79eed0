"""Staff, seller and fleet reports built on the employee, seller and vehicle dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_start
from starforge.functions.money import mean_money, money
from starforge.functions.text import band
from starforge.operators.dedup import current_lines
from starforge.plans.common import revenue
from starforge.plans.common import CURRENT_LINES_CTE
from starforge.plans.dimensions import EMPLOYEES_CTE, SELLERS_CTE, VEHICLES_CTE, parent_dimensions, sellers_of, vehicles_of
from starforge.sources.tables import Tables

MONEY = "decimal(18,2)"

TENURE_BANDS = ((1, "0-1"), (5, "1-4"), (10, "5-9"))


def team_members(sellers: DataFrame) -> DataFrame:
    """Each manager's team: the sorted distinct seller ids reporting to them."""
    return (sellers.filter(F.col("manager_id").isNotNull())
                   .groupBy("manager_id")
                   .agg(F.sort_array(F.collect_set("seller_id")).alias("members"))
                   .select("manager_id", F.size("members").cast("int").alias("team_size"), "members"))


def run_seller_team_members(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's team: the sorted distinct seller ids reporting to them."""
    return team_members(sellers_of(Tables(spark, root)))


def tenure_bands(employees: DataFrame) -> DataFrame:
    """Headcount, active headcount and mean salary per department and tenure band."""
    e = employees.select(F.coalesce("dept_key", F.lit("UNMATCHED")).alias("dept_key"),
                         band("tenure_years", TENURE_BANDS, "10+", null_label="unknown").alias("band"),
                         "status", "monthly_salary")
    return e.groupBy("dept_key", "band").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("status") == "Activo").alias("active"),
        mean_money(F.sum("monthly_salary"), F.count("monthly_salary")).alias("avg_salary"))


def run_staff_tenure_bands(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, active headcount and mean salary per department and tenure band."""
    return tenure_bands(parent_dimensions(Tables(spark, root))["employees"])


def seller_performance(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Monthly revenue per seller against the profile target, attainment and commission."""
    cur = current_lines(lines).filter(F.col("seller_id").isNotNull())
    per = cur.groupBy("seller_id", month_start("sold_date").alias("month")).agg(
        F.sum(revenue()).alias("_rev"))
    s = sellers.select(F.col("seller_id").alias("_sid"), "monthly_target", "commission")
    j = per.join(s, per["seller_id"] == s["_sid"], "inner")
    attainment = F.when(F.col("monthly_target").isNull() | (F.col("monthly_target") == 0), F.lit(None)) \
        .otherwise(F.col("_rev").cast("double") / F.col("monthly_target").cast("double"))
    return j.select("seller_id", "month", F.col("_rev").cast(MONEY).alias("revenue"),
                    F.col("monthly_target").cast(MONEY).alias("target"), attainment.alias("attainment"),
                    money(F.col("_rev") * F.col("commission").cast("decimal(12,6)")).alias("commission"))


def run_seller_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per seller against the profile target, attainment and commission."""
    t = Tables(spark, root)
    return seller_performance(t.invoice_lines, sellers_of(t))


def accumulated_depreciation(age_years: Column) -> Column:
    """What a vehicle has lost in value at an age; null when its rate is unknown."""
    pv = F.col("purchase_value").cast(MONEY)
    dep = F.col("depreciation").cast("decimal(12,6)")
    acc = money(F.least(pv, pv * dep * age_years.cast("decimal(10,0)")))
    return F.when(F.col("depreciation").isNull(), F.lit(None).cast(MONEY)).otherwise(acc)


def book_value(vehicles: DataFrame) -> DataFrame:
    """Straight-line depreciation and net book value per vehicle."""
    pv = F.col("purchase_value").cast(MONEY)
    acc = accumulated_depreciation(F.col("age_years"))
    return vehicles.select("vehicle_id", "dc_id", pv.alias("purchase_value"), "age_years", "depreciation",
                           acc.alias("accumulated"), (pv - acc).cast(MONEY).alias("book_value"),
                           (acc == pv).alias("fully_depreciated"))


def run_fleet_book_value(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line depreciation and net book value per vehicle."""
    return book_value(vehicles_of(Tables(spark, root)))


def _normal_cdf(z):
    """Standard normal CDF from native functions (Abramowitz-Stegun 7.1.26 for erf)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (F.lit(1.421413741)
                + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    erf = F.lit(1.0) - poly * F.exp(-x * x)
    return F.when(z >= 0, (F.lit(1.0) + erf) / 2).otherwise((F.lit(1.0) - erf) / 2)


def goal_attainment(lines: DataFrame, sellers: DataFrame, as_of: str = "2025-12-15",
                    history_days: int = 90) -> DataFrame:
    """Chance that each seller meets the monthly target, from month-to-date revenue and the
    mean and spread of their daily revenue over the previous ``history_days`` days.

    The rest of the month is projected as (remaining days) x mean daily revenue, with a
    standard deviation of sqrt(remaining days) x daily spread; the probability is the
    normal tail above the gap to target. Sellers without lines this month still get a
    row from their history.
    """
    day = F.to_date(F.lit(as_of))
    first = F.trunc(day, "month")
    hist_start = F.date_sub(first, history_days)
    cur = current_lines(lines).filter(F.col("seller_id").isNotNull() &
                                      (F.col("sold_date") >= hist_start) & (F.col("sold_date") <= day))
    daily = cur.groupBy("seller_id", "sold_date").agg(F.sum(revenue()).cast("double").alias("_rev"))
    mtd = daily.filter(F.col("sold_date") >= first).groupBy("seller_id").agg(F.sum("_rev").alias("mtd"))
    # Moments over all history days; days without sales count as zero revenue.
    n = F.lit(float(history_days))
    past = daily.filter(F.col("sold_date") < first).groupBy("seller_id").agg(
        (F.sum("_rev") / n).alias("daily_mean"), (F.sum(F.col("_rev") * F.col("_rev")) / n).alias("_m2"))
    past = past.withColumn("_sd", F.sqrt(F.greatest(F.col("_m2") - F.col("daily_mean") ** 2, F.lit(0.0))))
    s = sellers.select("seller_id", F.col("monthly_target").cast("double").alias("target"))
    j = s.join(mtd, "seller_id", "left").join(past, "seller_id", "left")
    remaining = F.datediff(F.last_day(day), day)
    j = j.withColumn("remaining_days", remaining.cast("int")) \
         .withColumn("mtd", F.coalesce("mtd", F.lit(0.0))) \
         .withColumn("daily_mean", F.coalesce("daily_mean", F.lit(0.0)))
    projected = F.col("mtd") + F.col("remaining_days") * F.col("daily_mean")
    sd = F.sqrt(F.col("remaining_days").cast("double")) * F.coalesce(F.col("_sd"), F.lit(0.0))
    gap_z = (F.col("target") - projected) / sd
    prob = (F.when(F.col("target").isNull() | (F.col("target") <= 0), F.lit(None))
             .when(sd <= 0, F.when(projected >= F.col("target"), 1.0).otherwise(0.0))
             .otherwise(F.lit(1.0) - _normal_cdf(gap_z)))
    return j.select("seller_id", F.lit(as_of).cast("date").alias("as_of"), "target", "mtd",
                    "daily_mean", "remaining_days", projected.alias("projected"),
                    prob.alias("probability"))


def run_goal_attainment_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each seller meets the monthly target, from month-to-date revenue and the mean
    and spread of their daily revenue over the previous ``history_days`` days."""
    t = Tables(spark, root)
    return goal_attainment(t.invoice_lines, sellers_of(t))



TEAM_MEMBERS_SQL = f"""
WITH {SELLERS_CTE}
SELECT manager_id, CAST(count(DISTINCT seller_id) AS INTEGER) AS team_size,
       list(DISTINCT seller_id ORDER BY seller_id) AS members
FROM sel WHERE manager_id IS NOT NULL GROUP BY manager_id"""

TENURE_BANDS_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT coalesce(dept_key, 'UNMATCHED') AS dept_key,
       CASE WHEN tenure_years IS NULL THEN 'unknown' WHEN tenure_years < 1 THEN '0-1' WHEN tenure_years < 5 THEN '1-4'
            WHEN tenure_years < 10 THEN '5-9' ELSE '10+' END AS band,
       count(*) AS employees, count(*) FILTER (WHERE status = 'Activo') AS active,
       CAST(round(avg(monthly_salary), 2) AS DECIMAL(18,2)) AS avg_salary
FROM emp GROUP BY ALL"""

SELLER_PERFORMANCE_SQL = f"""
WITH {SELLERS_CTE}, {CURRENT_LINES_CTE},
r AS (SELECT seller_id, date_trunc('month', sold_date)::DATE AS month,
             sum(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS rev FROM cur WHERE seller_id IS NOT NULL GROUP BY ALL)
SELECT r.seller_id, r.month, CAST(r.rev AS DECIMAL(18,2)) AS revenue, CAST(sel.monthly_target AS DECIMAL(18,2)) AS target,
       CASE WHEN sel.monthly_target IS NULL OR sel.monthly_target = 0 THEN NULL
            ELSE CAST(r.rev AS DOUBLE) / CAST(sel.monthly_target AS DOUBLE) END AS attainment,
       CAST(round(r.rev * CAST(sel.commission AS DECIMAL(12,6)), 2) AS DECIMAL(18,2)) AS commission
FROM r JOIN sel ON r.seller_id = sel.seller_id"""

BOOK_VALUE_SQL = f"""
WITH {VEHICLES_CTE},
a AS (SELECT vehicle_id, dc_id, purchase_value, age_years, depreciation,
             CASE WHEN depreciation IS NULL THEN NULL ELSE CAST(round(least(purchase_value,
               purchase_value * CAST(depreciation AS DECIMAL(12,6)) * CAST(age_years AS DECIMAL(10,0))), 2)
               AS DECIMAL(18,2)) END AS accumulated FROM veh)
SELECT *, CAST(purchase_value - accumulated AS DECIMAL(18,2)) AS book_value,
       accumulated = purchase_value AS fully_depreciated FROM a"""
