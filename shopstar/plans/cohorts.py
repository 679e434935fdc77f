"""Acquisition cohorts, retention, survival and their averages.

All of them come from :func:`cohort_ages`, which reads the sales once: they become one
row per (customer, order month), then one per (cohort, order month).  From there on the
tables are bounded by the calendar span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.columns import month_start, months_between_months, quarter_start, ratio
from shopstar.warehouse import CLEAN_SALES_CTE

# Ages shown as columns of the retention heatmap.
MATRIX_AGES = 13


def acquisition(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's first order, acquisition month and months from signup to acquisition."""
    first = (sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("order_date").alias("first_order_date")))
    signup = customers.select("customer_id", "signup_date")
    return (first.join(signup, "customer_id", "left")
            .select("customer_id", "first_order_date",
                    month_start("first_order_date").alias("acquisition_month"), "signup_date",
                    months_between_months("first_order_date", "signup_date").alias("months_from_signup")))


def cohort_sizes(acquired: DataFrame) -> DataFrame:
    return acquired.groupBy("acquisition_month").agg(F.count(F.lit(1)).alias("customers"))


def cohort_ages(sales: DataFrame) -> DataFrame:
    """Every cohort at every age up to the last order month of all sales, idle ages included.

    Columns: ``active`` customers, ``leaving`` ones (no purchase at a later age) and
    ``revenue`` of the age, beside the cohort's ``cohort_size`` and ``first_month_revenue``.
    Guest sales belong to no cohort but count for the last order month.
    """
    customer = Window.partitionBy("customer_id")
    months = (sales.groupBy("customer_id", month_start("order_date").alias("month"))
              .agg(F.sum("sales").alias("revenue"))
              .withColumn("acquisition_month", F.when(F.col("customer_id").isNotNull(), F.min("month").over(customer)))
              .withColumn("leaving", (F.col("month") == F.max("month").over(customer)).cast("long")))
    by_month = (months.filter(F.col("month").isNotNull()).groupBy("acquisition_month", "month")
                .agg(F.count(F.lit(1)).alias("active"), F.sum("leaving").alias("leaving"), F.sum("revenue").alias("revenue"))
                .withColumn("_last", F.max("month").over(Window.partitionBy())))
    figures = ["active", "leaving", "revenue"]
    age = months_between_months("month", "acquisition_month")
    per_cohort = (by_month.filter(F.col("acquisition_month").isNotNull()).groupBy("acquisition_month")
                  .agg(F.max("_last").alias("_last"),
                       F.map_from_entries(F.collect_list(F.struct(age, F.struct(*figures)))).alias("_ages")))
    first = F.col("_ages")[F.lit(0)]
    dense = per_cohort.select(
        "acquisition_month", "_ages", first["active"].alias("cohort_size"), first["revenue"].alias("first_month_revenue"),
        F.explode(F.sequence(F.lit(0), months_between_months("_last", "acquisition_month"))).alias("age"))
    found = F.try_element_at("_ages", F.col("age"))
    return dense.select("acquisition_month", "age", "cohort_size", "first_month_revenue",
                        *[F.coalesce(found[c], F.lit(0).cast(by_month.schema[c].dataType)).alias(c) for c in figures])


def cohort_retention(ages: DataFrame) -> DataFrame:
    """Active customers and retention of every cohort at every age, idle ages at zero."""
    return ages.select("acquisition_month", "age", "active", "cohort_size", ratio("active", "cohort_size").alias("retention"))


def cohort_revenue_retention(ages: DataFrame) -> DataFrame:
    """Revenue of every cohort at every age, as a share of its first-month revenue.

    Customer counts say who came back; revenue says how much of the cohort's value came back.
    """
    return ages.select("acquisition_month", "age", "cohort_size", "active", "revenue", "first_month_revenue",
                       ratio("revenue", "first_month_revenue").alias("revenue_retention"),
                       ratio("revenue", "cohort_size").alias("revenue_per_customer"))


def retention_matrix(retention: DataFrame, ages: int = MATRIX_AGES) -> DataFrame:
    """Cohorts as rows and retention at ages 0..ages-1 as columns; null beyond the data."""
    wide = (retention.filter(F.col("age") < ages)
            .groupBy("acquisition_month", "cohort_size")
            .pivot("age", list(range(ages))).agg(F.first("retention")))
    return wide.select("acquisition_month", "cohort_size",
                       *[F.col(str(a)).alias(f"age_{a}") for a in range(ages)])


def survival_curve(ages: DataFrame) -> DataFrame:
    """Share of each cohort whose last purchase came at each age or later."""
    later = Window.partitionBy("acquisition_month").orderBy(F.col("age").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ages.withColumn("surviving", F.sum("leaving").over(later))
            .select("acquisition_month", "age", "surviving", "cohort_size", ratio("surviving", "cohort_size").alias("survival")))


def average_retention(retention: DataFrame) -> DataFrame:
    """Retention by age over all cohorts reaching it, weighted by cohort size."""
    return (retention.groupBy("age")
            .agg(F.count(F.lit(1)).alias("cohorts"), F.sum("cohort_size").alias("customers"),
                 F.sum("active").alias("active"))
            .withColumn("avg_retention", ratio("active", "customers")))


def quarterly_cohort_retention(retention: DataFrame) -> DataFrame:
    """Retention by age for cohorts grouped by acquisition quarter, weighted by size."""
    return (retention.groupBy(quarter_start("acquisition_month").alias("cohort_quarter"), "age")
            .agg(F.count(F.lit(1)).alias("cohorts"), F.sum("cohort_size").alias("customers"),
                 F.sum("active").alias("active"))
            .withColumn("retention", ratio("active", "customers")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the plans above.

_COHORT_CTE = f"""{CLEAN_SALES_CTE},
cm AS (SELECT DISTINCT customer_id, DATE_TRUNC('month', order_date)::DATE AS month
       FROM clean WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, MIN(month) AS acquisition_month FROM cm GROUP BY customer_id),
aged AS (SELECT cm.customer_id, f.acquisition_month,
                ((YEAR(cm.month) - YEAR(f.acquisition_month)) * 12
                 + MONTH(cm.month) - MONTH(f.acquisition_month))::INT AS age
         FROM cm JOIN firsts f USING (customer_id)),
sizes AS (SELECT acquisition_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
last_month AS (SELECT DATE_TRUNC('month', MAX(order_date))::DATE AS m FROM clean),
grid AS (SELECT s.acquisition_month, s.cohort_size,
                UNNEST(RANGE(0, ((YEAR(l.m) - YEAR(s.acquisition_month)) * 12
                                 + MONTH(l.m) - MONTH(s.acquisition_month)) + 1))::INT AS age
         FROM sizes s, last_month l),
retention AS (
  SELECT g.acquisition_month, g.age, COUNT(a.customer_id) AS active, g.cohort_size,
         COUNT(a.customer_id)::DOUBLE / g.cohort_size AS retention
  FROM grid g LEFT JOIN aged a ON a.acquisition_month = g.acquisition_month AND a.age = g.age
  GROUP BY g.acquisition_month, g.age, g.cohort_size)"""

CUSTOMER_ACQUISITION_MONTH_SQL = f"""WITH {CLEAN_SALES_CTE},
firsts AS (SELECT customer_id, MIN(order_date) AS first_order_date FROM clean
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT f.customer_id, first_order_date, DATE_TRUNC('month', first_order_date)::DATE AS acquisition_month,
       c.signup_date,
       ((YEAR(first_order_date) - YEAR(c.signup_date)) * 12
        + MONTH(first_order_date) - MONTH(c.signup_date))::INT AS months_from_signup
FROM firsts f LEFT JOIN customer_dimension c USING (customer_id)"""

COHORT_SIZE_SQL = f"""WITH {_COHORT_CTE} SELECT acquisition_month, cohort_size AS customers FROM sizes"""

COHORT_RETENTION_SQL = f"""WITH {_COHORT_CTE} SELECT * FROM retention"""

SURVIVAL_CURVE_SQL = f"""WITH {_COHORT_CTE},
last_age AS (SELECT customer_id, acquisition_month, MAX(age) AS last_age FROM aged GROUP BY 1, 2)
SELECT g.acquisition_month, g.age, COUNT(l.customer_id) AS surviving, g.cohort_size,
       COUNT(l.customer_id)::DOUBLE / g.cohort_size AS survival
FROM grid g LEFT JOIN last_age l ON l.acquisition_month = g.acquisition_month AND l.last_age >= g.age
GROUP BY g.acquisition_month, g.age, g.cohort_size"""

AVERAGE_RETENTION_SQL = f"""WITH {_COHORT_CTE}
SELECT age, COUNT(*) AS cohorts, SUM(cohort_size) AS customers, SUM(active) AS active,
       SUM(active)::DOUBLE / SUM(cohort_size) AS avg_retention
FROM retention GROUP BY age"""

QUARTERLY_COHORT_RETENTION_SQL = f"""WITH {_COHORT_CTE}
SELECT DATE_TRUNC('quarter', acquisition_month)::DATE AS cohort_quarter, age, COUNT(*) AS cohorts,
       SUM(cohort_size) AS customers, SUM(active) AS active, SUM(active)::DOUBLE / SUM(cohort_size) AS retention
FROM retention GROUP BY 1, 2"""

RETENTION_MATRIX_SQL = f"""WITH {_COHORT_CTE}
SELECT acquisition_month, cohort_size,
       MAX(retention) FILTER (WHERE age = 0) AS age_0,
       MAX(retention) FILTER (WHERE age = 1) AS age_1,
       MAX(retention) FILTER (WHERE age = 2) AS age_2,
       MAX(retention) FILTER (WHERE age = 3) AS age_3,
       MAX(retention) FILTER (WHERE age = 4) AS age_4,
       MAX(retention) FILTER (WHERE age = 5) AS age_5,
       MAX(retention) FILTER (WHERE age = 6) AS age_6,
       MAX(retention) FILTER (WHERE age = 7) AS age_7,
       MAX(retention) FILTER (WHERE age = 8) AS age_8,
       MAX(retention) FILTER (WHERE age = 9) AS age_9,
       MAX(retention) FILTER (WHERE age = 10) AS age_10,
       MAX(retention) FILTER (WHERE age = 11) AS age_11,
       MAX(retention) FILTER (WHERE age = 12) AS age_12
FROM retention GROUP BY acquisition_month, cohort_size"""

COHORT_REVENUE_RETENTION_SQL = f"""WITH {CLEAN_SALES_CTE},
cm AS (SELECT customer_id, DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales) AS revenue
       FROM clean WHERE customer_id IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_id, MIN(month) AS acquisition_month FROM cm GROUP BY customer_id),
by_age AS (SELECT f.acquisition_month,
                  ((YEAR(cm.month) - YEAR(f.acquisition_month)) * 12
                   + MONTH(cm.month) - MONTH(f.acquisition_month))::INT AS age,
                  COUNT(*) AS active, SUM(cm.revenue) AS revenue
           FROM cm JOIN firsts f USING (customer_id) GROUP BY 1, 2),
base AS (SELECT acquisition_month, active AS cohort_size, revenue AS first_month_revenue
         FROM by_age WHERE age = 0),
last_month AS (SELECT DATE_TRUNC('month', MAX(order_date))::DATE AS m FROM clean),
grid AS (SELECT b.*, UNNEST(RANGE(0, ((YEAR(l.m) - YEAR(b.acquisition_month)) * 12
                                     + MONTH(l.m) - MONTH(b.acquisition_month)) + 1))::INT AS age
         FROM base b, last_month l)
SELECT g.acquisition_month, g.age, g.cohort_size, COALESCE(a.active, 0) AS active,
       COALESCE(a.revenue, 0) AS revenue, g.first_month_revenue,
       COALESCE(a.revenue, 0)::DOUBLE / NULLIF(g.first_month_revenue, 0) AS revenue_retention,
       COALESCE(a.revenue, 0)::DOUBLE / g.cohort_size AS revenue_per_customer
FROM grid g LEFT JOIN by_age a ON a.acquisition_month = g.acquisition_month AND a.age = g.age"""
