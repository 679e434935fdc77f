"""Monthly revenue series and their statistics: anomalies, bands, rolling stats, trends.

A series is one row per (key, month) after aggregation, so every window below runs
over at most one row per calendar month of one key; the raw lines are reduced by a
map-side-combined aggregate first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.columns import month_start, ratio
from shopstar.plans.dashboard import every_month, top_n_per_group
from shopstar.plans.lod import join_null_safe
from shopstar.sources.sinks import ensure_checkpoint_dir
from shopstar.warehouse import CLEAN_SALES_CTE

Z_LIMIT = 2.0

#: Ways to split sales when looking for what made a month unusual.
DRIVERS = {"product": "product_id", "customer": "customer_id", "location": "geography_id", "campaign": "campaign_id"}


def monthly_revenue(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue as a double per key and order month with sales."""
    return (rows.groupBy(*keys, month_start("order_date").alias("month"))
            .agg(F.sum("sales").cast("double").alias("revenue")))


def filled_monthly_revenue(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue per key for every month of the span of all ``rows``, 0 where none."""
    return every_month(monthly_revenue(rows, keys), keys, {"revenue": F.lit(0.0)})


def z_scores(series: DataFrame, keys: list[str]) -> DataFrame:
    """Add mean, sample sd, z, the two-sd band and the anomaly flag per series."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    sd = F.stddev_samp("revenue").over(w)
    out = (series.withColumn("mean", F.avg("revenue").over(w))
           .withColumn("sd", F.when(F.isnan(sd), None).otherwise(sd)))
    z = F.when(F.col("sd") > 0, (F.col("revenue") - F.col("mean")) / F.col("sd"))
    return (out.withColumn("z", z)
            .withColumn("lower", F.col("mean") - F.lit(Z_LIMIT) * F.col("sd"))
            .withColumn("upper", F.col("mean") + F.lit(Z_LIMIT) * F.col("sd"))
            .withColumn("anomaly", F.coalesce(F.abs("z") > F.lit(Z_LIMIT), F.lit(False))))


def monthly_sales_anomalies(sales: DataFrame) -> DataFrame:
    return z_scores(monthly_revenue(sales, []), []).select(
        "month", "revenue", "mean", "sd", "z", "lower", "upper", "anomaly")


def regional_monthly_anomalies(rows: DataFrame) -> DataFrame:
    """``rows`` carry ``region``; one z-score series per region, all in one job."""
    return z_scores(monthly_revenue(rows, ["region"]), ["region"]).select(
        "region", "month", "revenue", "mean", "sd", "z", "lower", "upper", "anomaly")


def campaign_anomaly_overlap(sales: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    per = (sales.groupBy(month_start("order_date").alias("month"))
           .agg(F.sum("sales").alias("revenue"),
                F.sum(F.when(F.col("campaign_id").isNotNull(), F.col("sales")).otherwise(zero))
                 .alias("campaign_revenue"),
                F.sum(F.when(F.col("campaign_id").isNull(), F.col("sales")).otherwise(zero))
                 .alias("organic_revenue")))
    scored = z_scores(per.withColumn("revenue_d", F.col("revenue").cast("double"))
                      .withColumnRenamed("revenue", "_rev").withColumnRenamed("revenue_d", "revenue"), [])
    return scored.select("month", F.col("_rev").alias("revenue"), "campaign_revenue", "organic_revenue",
                         ratio("campaign_revenue", "_rev").alias("campaign_share"), "z", "anomaly")


def anomaly_campaign_match(rows: DataFrame, campaigns: DataFrame, flights: DataFrame) -> DataFrame:
    """Campaigns that ran in each region's anomalous months, with their days and part of the revenue.

    ``rows`` carry ``region``. Days of overlapping flights count once; a flight without an end
    goes on. A month without any running campaign keeps one row with null campaign columns.
    Sales are read once, per region, month and campaign; all else works on that small table.
    """
    cells = (rows.groupBy("region", month_start("order_date").alias("month"), "campaign_id")
             .agg(F.sum("sales").alias("campaign_revenue")))
    months = cells.groupBy("region", "month").agg(F.sum("campaign_revenue").alias("total"))
    odd = z_scores(months.withColumn("revenue", F.col("total").cast("double")), ["region"]).filter("anomaly").select("region", "month", "z", "total")
    begin, end = F.greatest("start_date", "month"), F.least("end_date", F.last_day("month"))  # least skips a null end
    days = (flights.join(odd.select("month").distinct(), F.col("start_date") <= F.last_day("month"))
            .filter(begin <= end).select("month", "campaign_id", F.explode(F.sequence(begin, end)).alias("day")))
    running = days.groupBy("month", "campaign_id").agg(F.countDistinct("day").cast("int").alias("flight_days"))
    names = campaigns.select("campaign_id", "campaign_name")
    matched = odd.join(running.join(names, "campaign_id", "left"), "month", "left")
    found = join_null_safe(matched, cells.filter(F.col("campaign_id").isNotNull()), ["region", "month", "campaign_id"], "left")
    revenue = F.when(F.col("campaign_id").isNotNull(), F.coalesce("campaign_revenue", F.lit(0))).cast("decimal(28,2)")
    return (found.withColumn("campaign_revenue", revenue)
            .select("region", "month", "z", "campaign_id", "campaign_name", "flight_days", "campaign_revenue",
                    ratio("campaign_revenue", "total").alias("revenue_share")))


def anomaly_drivers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products, customers, locations and campaigns behind each anomalous month's deviation.

    A member's share is its own deviation from its average month over that of all sales, so the
    shares of all members add up to 1. Members without sales in the month count too: they explain
    a weak month. Sales are read once and kept as one row per member and month. The anomalous
    months, at most a quarter of all months, are then columns of one row per member.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    split = F.explode(F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(c).alias("member")) for name, c in DRIVERS.items())))
    cells = (sales.select(month_start("order_date").alias("month"), "sales", split.alias("_by")).select("month", "sales", "_by.*")
             .groupBy("dimension", "member", "month").agg(F.sum("sales").alias("revenue")).checkpoint())
    months = (cells.filter("dimension = 'location'").groupBy("month").agg(F.sum("revenue").cast("double").alias("revenue"))
              .withColumn("months", F.count(F.lit(1)).over(Window.partitionBy())))
    odd = z_scores(months, []).filter("anomaly").select("month", "months", (F.col("revenue") - F.col("mean")).alias("gap")).collect()
    in_month = F.array(*(F.struct(F.lit(r.month).alias("month"), F.lit(r.months).alias("months"), F.lit(r.gap).alias("gap"),
                                  F.coalesce(F.sum(F.when(F.col("month") == r.month, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
                         for r in odd))
    if not odd:
        in_month = F.lit(None).cast("array<struct<month:date,months:bigint,gap:double,revenue:decimal(28,2)>>")
    members = cells.groupBy("dimension", "member").agg(F.sum("revenue").alias("total"), in_month.alias("_months"))
    rows = members.select("dimension", "member", "total", F.explode("_months").alias("_in")).select("dimension", "member", "total", "_in.*")
    # Whole numbers of cents, so that equal shares are ties: revenue less average, times the number of months.
    above = F.col("revenue") * F.col("months").cast("decimal(6,0)") - F.col("total")
    top = top_n_per_group(rows.withColumn("_above", F.when(F.col("gap") < 0, -above).otherwise(above)), ["month", "dimension"],
                          [F.col("_above").desc(), F.col("member").isNull()], n, "member")
    usual = ratio("total", "months")
    return top.select("month", "dimension", "rank", "member", "revenue", usual.alias("usual_revenue"),
                      ((F.col("revenue").cast("double") - usual) / F.col("gap")).alias("share"))


def monthly_confidence_interval(rows: DataFrame, key: str = "category", z: float = 1.96) -> DataFrame:
    """95% interval of the mean monthly revenue per series."""
    series = monthly_revenue(rows, [key])
    stats = series.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("mean"),
                                    F.stddev_samp("revenue").alias("_sd"))
    sd = F.when(F.col("n") > 1, F.col("_sd"))
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    return (stats.withColumn("sd", sd)
            .select(key, "n", "mean", "sd", (F.col("mean") - half).alias("lower"),
                    (F.col("mean") + half).alias("upper")))


def monthly_rolling_stats(rows: DataFrame, key: str = "category") -> DataFrame:
    """Three-month moving average and six-month rolling sample sd, gaps filled with 0."""
    series = filled_monthly_revenue(rows, [key])
    w = Window.partitionBy(key).orderBy("month")
    sd6 = F.stddev_samp("revenue").over(w.rowsBetween(-5, 0))
    n6 = F.count(F.lit(1)).over(w.rowsBetween(-5, 0))
    return series.select(key, "month", "revenue",
                         F.avg("revenue").over(w.rowsBetween(-2, 0)).alias("moving_avg_3"),
                         F.when(n6 > 1, sd6).alias("rolling_sd_6"))


def category_trend_lines(rows: DataFrame, key: str = "category", base_year: int = 2021) -> DataFrame:
    """Least-squares line of monthly revenue on the month number, with r-squared."""
    series = monthly_revenue(rows, [key]).withColumn(
        "x", ((F.year("month") - base_year) * 12 + F.month("month") - 1).cast("double"))
    stats = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("revenue", "x").alias("_slope"),
        F.regr_intercept("revenue", "x").alias("_icpt"), F.regr_r2("revenue", "x").alias("_r2"),
        F.var_pop("x").alias("_vx"), F.var_pop("revenue").alias("_vy"))
    return stats.select(key, "n",
                        F.when(F.col("_vx") > 0, F.col("_slope")).alias("slope"),
                        F.when(F.col("_vx") > 0, F.col("_icpt")).alias("intercept"),
                        F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))


def category_reference_lines(rows: DataFrame, key: str = "category") -> DataFrame:
    series = monthly_revenue(rows, [key])
    ref = F.avg("revenue").over(Window.partitionBy(key))
    return (series.withColumn("reference", ref)
            .select(key, "month", "revenue", "reference",
                    (F.col("revenue") > F.col("reference")).alias("above_reference")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the plans above.

_CATEGORY_ROWS = f"""{CLEAN_SALES_CTE},
rows AS (SELECT c.*, p.category FROM clean c LEFT JOIN product_dimension p USING (product_id)),
series AS (SELECT category, DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales)::DOUBLE AS revenue
           FROM rows GROUP BY 1, 2)"""

MONTHLY_SALES_ANOMALIES_SQL = f"""WITH {CLEAN_SALES_CTE},
m AS (SELECT DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales)::DOUBLE AS revenue FROM clean GROUP BY 1),
s AS (SELECT *, AVG(revenue) OVER () AS mean, STDDEV_SAMP(revenue) OVER () AS sd FROM m)
SELECT month, revenue, mean, sd, CASE WHEN sd > 0 THEN (revenue - mean) / sd END AS z,
       mean - 2 * sd AS lower, mean + 2 * sd AS upper,
       COALESCE(ABS(CASE WHEN sd > 0 THEN (revenue - mean) / sd END) > 2, FALSE) AS anomaly
FROM s"""

REGIONAL_MONTHLY_ANOMALIES_SQL = f"""WITH {CLEAN_SALES_CTE},
m AS (SELECT g.region, DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales)::DOUBLE AS revenue
      FROM clean c LEFT JOIN geography_dimension g USING (geography_id) GROUP BY 1, 2),
s AS (SELECT *, AVG(revenue) OVER (PARTITION BY region) AS mean,
             STDDEV_SAMP(revenue) OVER (PARTITION BY region) AS sd FROM m)
SELECT region, month, revenue, mean, sd, CASE WHEN sd > 0 THEN (revenue - mean) / sd END AS z,
       mean - 2 * sd AS lower, mean + 2 * sd AS upper,
       COALESCE(ABS(CASE WHEN sd > 0 THEN (revenue - mean) / sd END) > 2, FALSE) AS anomaly
FROM s"""

CAMPAIGN_ANOMALY_OVERLAP_SQL = f"""WITH {CLEAN_SALES_CTE},
m AS (SELECT DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales) AS revenue,
             COALESCE(SUM(sales) FILTER (WHERE campaign_id IS NOT NULL), 0) AS campaign_revenue,
             COALESCE(SUM(sales) FILTER (WHERE campaign_id IS NULL), 0) AS organic_revenue
      FROM clean GROUP BY 1),
s AS (SELECT *, AVG(revenue::DOUBLE) OVER () AS mean, STDDEV_SAMP(revenue::DOUBLE) OVER () AS sd FROM m)
SELECT month, revenue, campaign_revenue, organic_revenue,
       campaign_revenue::DOUBLE / NULLIF(revenue::DOUBLE, 0) AS campaign_share,
       CASE WHEN sd > 0 THEN (revenue::DOUBLE - mean) / sd END AS z,
       COALESCE(ABS(CASE WHEN sd > 0 THEN (revenue::DOUBLE - mean) / sd END) > 2, FALSE) AS anomaly
FROM s"""

MONTHLY_CONFIDENCE_INTERVAL_SQL = f"""WITH {_CATEGORY_ROWS},
st AS (SELECT category, COUNT(*) AS n, AVG(revenue) AS mean,
              CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(revenue) END AS sd FROM series GROUP BY category)
SELECT category, n, mean, sd, mean - 1.96 * sd / SQRT(n) AS lower, mean + 1.96 * sd / SQRT(n) AS upper FROM st"""

MONTHLY_ROLLING_STATS_SQL = f"""WITH {_CATEGORY_ROWS},
span AS (SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('month', MIN(order_date)), DATE_TRUNC('month', MAX(order_date)),
                                       INTERVAL 1 MONTH))::DATE AS month FROM clean),
grid AS (SELECT k.category, s.month FROM (SELECT DISTINCT category FROM rows) k, span s),
filled AS (SELECT g.category, g.month, COALESCE(x.revenue, 0.0) AS revenue
           FROM grid g LEFT JOIN series x ON x.category IS NOT DISTINCT FROM g.category AND x.month = g.month)
SELECT category, month, revenue,
       AVG(revenue) OVER (PARTITION BY category ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg_3,
       STDDEV_SAMP(revenue) OVER (PARTITION BY category ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
         AS rolling_sd_6
FROM filled"""

CATEGORY_TREND_LINES_SQL = f"""WITH {_CATEGORY_ROWS},
pts AS (SELECT category, ((YEAR(month) - 2021) * 12 + MONTH(month) - 1)::DOUBLE AS x, revenue AS y FROM series)
SELECT category, COUNT(*) AS n,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN VAR_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept,
       CASE WHEN VAR_POP(x) > 0 AND VAR_POP(y) > 0 THEN REGR_R2(y, x) END AS r2
FROM pts GROUP BY category"""

CATEGORY_REFERENCE_LINES_SQL = f"""WITH {_CATEGORY_ROWS}
SELECT category, month, revenue, AVG(revenue) OVER (PARTITION BY category) AS reference,
       revenue > AVG(revenue) OVER (PARTITION BY category) AS above_reference
FROM series"""

ANOMALY_CAMPAIGN_MATCH_SQL = f"""WITH {CLEAN_SALES_CTE},
cells AS (SELECT region, DATE_TRUNC('month', order_date)::DATE AS month, campaign_id, SUM(sales) AS r
          FROM clean LEFT JOIN geography_dimension USING (geography_id) GROUP BY 1, 2, 3),
months AS (SELECT region, month, SUM(r) AS r FROM cells GROUP BY 1, 2),
scored AS (SELECT *, (r::DOUBLE - AVG(r::DOUBLE) OVER w) / NULLIF(STDDEV_SAMP(r::DOUBLE) OVER w, 0) AS z FROM months WINDOW w AS (PARTITION BY region)),
odd AS (SELECT * FROM scored WHERE ABS(z) > 2),
days AS (SELECT DISTINCT f.campaign_id, t.calendar_date AS day FROM campaign_flight f
         JOIN time_dimension t ON t.calendar_date BETWEEN f.start_date AND COALESCE(f.end_date, DATE '9999-12-31')),
running AS (SELECT campaign_id, DATE_TRUNC('month', day)::DATE AS month, COUNT(*)::INT AS flight_days FROM days GROUP BY 1, 2)
SELECT o.region, o.month, o.z, n.campaign_id, m.campaign_name, n.flight_days,
       CASE WHEN n.campaign_id IS NOT NULL THEN COALESCE(c.r, 0) END AS campaign_revenue,
       CASE WHEN n.campaign_id IS NOT NULL THEN COALESCE(c.r, 0) END::DOUBLE / NULLIF(o.r::DOUBLE, 0) AS revenue_share
FROM odd o LEFT JOIN running n ON n.month = o.month LEFT JOIN marketing_dimension m ON m.campaign_id = n.campaign_id
LEFT JOIN cells c ON c.region IS NOT DISTINCT FROM o.region AND c.month = o.month AND c.campaign_id = n.campaign_id"""

ANOMALY_DRIVERS_SQL = f"""WITH {CLEAN_SALES_CTE},
months AS (SELECT DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales)::DOUBLE AS r FROM clean GROUP BY 1),
odd AS (SELECT month, r - (SELECT AVG(r) FROM months) AS gap FROM months
        WHERE ABS(r - (SELECT AVG(r) FROM months)) > 2 * (SELECT STDDEV_SAMP(r) FROM months)),
cells AS (SELECT 'product' AS dimension, product_id AS member, order_date, sales FROM clean
          UNION ALL SELECT 'customer', customer_id, order_date, sales FROM clean
          UNION ALL SELECT 'location', geography_id, order_date, sales FROM clean
          UNION ALL SELECT 'campaign', campaign_id, order_date, sales FROM clean),
scored AS (SELECT odd.month, gap, dimension, member, COALESCE(SUM(sales) FILTER (DATE_TRUNC('month', order_date) = odd.month), 0) AS revenue,
                  SUM(sales) AS total, (SELECT COUNT(*) FROM months) AS n FROM cells CROSS JOIN odd GROUP BY ALL)
SELECT month, dimension, ROW_NUMBER() OVER (PARTITION BY month, dimension
                                            ORDER BY SIGN(gap) * (revenue * n - total) DESC, member NULLS LAST)::INT AS rank,
       member, revenue, total::DOUBLE / n AS usual_revenue, (revenue::DOUBLE - total::DOUBLE / n) / gap AS share
FROM scored QUALIFY rank <= 10"""
