"""Level-of-detail expressions and the dashboard filter order.

FIXED, INCLUDE and EXCLUDE expressions compute an aggregate at a grain other than
the view's and bring it back to the view.  Here each is an aggregate at its own
grain joined back on the grain's keys: customer-level values are reduced to one
row per customer before they meet the view, so a lifetime value is never summed
once per sale.  Joins on possibly-null dimension values are null-safe.  The
customer-level joins are shuffled sort-merge joins, where adaptive execution
splits the hot wholesale account instead of windowing its rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.columns import ratio
from shopstar.warehouse import CLEAN_SALES_CTE, HISTORY_CTE

# Quantiles reported for customer lifetime value.
CLV_QUANTILES = (0.5, 0.75, 0.9, 0.99)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], r[f"_r_{k}"]))
    return out.drop(*[f"_r_{k}" for k in keys])


def _named(measures: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in measures.items()]


def lod_fixed(rows: DataFrame, dims: list[str], measures: dict[str, Column]) -> DataFrame:
    """``{ FIXED dims : agg }``: aggregate at exactly ``dims`` and attach the values to every row.

    The aggregate is reduced to one row per ``dims`` value before it meets the
    rows, and the join is null-safe, so null dimension values keep their value.
    The attached column can serve as a dimension of the view (a cohort year, say).
    """
    fixed = rows.groupBy(*dims).agg(*_named(measures))
    return join_null_safe(rows, fixed, dims, "left")


def lod_include(rows: DataFrame, view_dims: list[str], extra_dims: list[str],
                inner: dict[str, Column], outer: dict[str, Column]) -> DataFrame:
    """``{ INCLUDE extra : inner }`` shown at ``view_dims``: aggregate at view plus extra, then ``outer``."""
    finer = rows.groupBy(*view_dims, *extra_dims).agg(*_named(inner))
    return finer.groupBy(*view_dims).agg(*_named(outer))


def lod_exclude(rows: DataFrame, view_dims: list[str], drop_dims: list[str],
                measures: dict[str, Column]) -> DataFrame:
    """``{ EXCLUDE drop : agg }``: one row per view group with the aggregate over base rows at the coarser grain.

    The coarse aggregate is computed from the rows themselves, never as an
    aggregate of the view's aggregates.
    """
    coarse = [d for d in view_dims if d not in drop_dims]
    view_rows = rows.select(*view_dims).distinct()
    if coarse:
        return join_null_safe(view_rows, rows.groupBy(*coarse).agg(*_named(measures)), coarse, "left")
    total = rows.agg(*_named(measures)).withColumn("_all", F.lit(1))
    return view_rows.withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all").drop("_all")


def view(rows: DataFrame, dims: list[str], measures: dict[str, Column], source_filter: Column | None = None,
         context_filter: Column | None = None, fixed: dict[str, tuple[list[str], Column]] | None = None,
         dimension_filter: Column | None = None, include: dict[str, tuple[list[str], Column, Column]] | None = None,
         exclude: dict[str, tuple[list[str], Column]] | None = None, measure_filter: Column | None = None,
         table_calcs: dict[str, Column] | None = None, reference_lines: dict[str, Column] | None = None) -> DataFrame:
    """One dashboard view in the order its filters and calculations apply.

    1 the source filter and the context filter, 2 FIXED values ``{name: (dims, aggregate)}``
    (which see only rows that passed these), 3 the dimension filter (which cannot change the
    FIXED values), 4 the grouped measures at ``dims``, beside them INCLUDE values
    ``{name: (extra dims, inner aggregate, outer aggregate of column name)}`` and EXCLUDE
    values ``{name: (dropped dims, aggregate)}``, 5 the measure filter, 6 table calculations
    and 7 reference lines over the rows that are left (window expressions).
    """
    for condition in (source_filter, context_filter):
        if condition is not None:
            rows = rows.filter(condition)
    for name, (fdims, expr) in (fixed or {}).items():
        rows = lod_fixed(rows, fdims, {name: expr})
    if dimension_filter is not None:
        rows = rows.filter(dimension_filter)
    out = rows.groupBy(*dims).agg(*_named(measures))
    for name, (extra, inner, outer) in (include or {}).items():
        out = join_null_safe(out, lod_include(rows, dims, extra, {name: inner}, {name: outer}), dims, "left")
    for name, (dropped, expr) in (exclude or {}).items():
        out = join_null_safe(out, lod_exclude(rows, dims, dropped, {name: expr}), dims, "left")
    if measure_filter is not None:
        out = out.filter(measure_filter)
    for calculations in (table_calcs, reference_lines):
        if calculations:
            out = out.withColumns(calculations)
    return out


def region_category_view(rows: DataFrame, from_year: int = 2023, ship_mode: str = "Standard Class",
                         min_margin: float = 0.10) -> DataFrame:
    """Revenue per region and category beside values at the customer's, state's and region's own level.

    ``rows`` carry ``category``, ``region`` and ``state``. The customers' value is the mean over
    the distinct customers of a cell, so it is an INCLUDE of the customer over a FIXED value.
    """
    best_first = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    out = view(rows, ["region", "category"], {"revenue": F.sum("sales").cast("decimal(28,2)"), "profit": F.sum("profit")},
               source_filter=F.col("customer_id").isNotNull(),
               context_filter=F.col("order_date") >= F.lit(dt.date(from_year, 1, 1)),
               fixed={"customer_total": (["customer_id"], F.sum("sales"))},
               dimension_filter=F.col("ship_mode") == ship_mode,
               include={"customer_value": (["customer_id"], F.first("customer_total"), F.avg(F.col("customer_value").cast("double"))),
                        "state_average": (["state"], F.sum("sales"), F.avg(F.col("state_average").cast("double")))},
               exclude={"region_line_average": (["category"], ratio(F.sum("sales"), F.count(F.lit(1))))},
               measure_filter=ratio("profit", "revenue") > min_margin,
               table_calcs={"region_rank": F.rank().over(best_first).cast("int")},
               reference_lines={"reference_line": F.avg(F.col("revenue").cast("double")).over(Window.partitionBy())})
    return out.drop("profit").select("region", "category", "revenue", "customer_value", "state_average",
                                     "region_line_average", "region_rank", "reference_line")


def customer_lifetime_value(sales: DataFrame) -> DataFrame:
    """FIXED customer-level value: revenue, orders, first and last order of every customer."""
    return (sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.sum("sales").alias("lifetime_value"), F.countDistinct("order_id").alias("orders"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def lod_fixed_filtered_view(rows: DataFrame, from_year: int = 2023,
                            category: str = "Technology") -> DataFrame:
    """FIXED customer revenue under a context filter (year) and a dimension filter (category).

    The context filter runs before the FIXED value and changes it; the dimension
    filter runs after it and does not.
    """
    context = rows.filter((F.col("order_date") >= F.lit(dt.date(from_year, 1, 1)))
                          & F.col("customer_id").isNotNull())
    shown = F.col("category") == F.lit(category)
    return (context.groupBy("customer_id")
            .agg(F.sum("sales").alias("fixed_customer_revenue"),
                 F.sum(F.when(shown, F.col("sales"))).alias("technology_revenue"), F.count_if(shown).alias("_lines"))
            .filter("_lines > 0")
            .select("customer_id", "technology_revenue", "fixed_customer_revenue",
                    ratio("technology_revenue", "fixed_customer_revenue").alias("technology_share")))


def lod_include_region(rows: DataFrame) -> DataFrame:
    """Per category, the mean of its per-region revenues (INCLUDE region); ``rows`` carry both."""
    return lod_include(rows, ["category"], ["region"], {"r": F.sum("sales")},
                       {"regions": F.count(F.lit(1)), "avg_region_revenue": F.avg(F.col("r").cast("double")),
                        "revenue": F.sum("r").cast("decimal(28,2)")})


def lod_exclude_category(rows: DataFrame) -> DataFrame:
    """Per (category, region) mean line sales against the region's mean over all lines (EXCLUDE category)."""
    pairs = (rows.groupBy("category", "region")
             .agg(F.sum("sales").alias("revenue"), F.count(F.lit(1)).alias("lines")))
    region = Window.partitionBy("region")
    return (pairs
            .withColumn("pair_avg_sales", ratio("revenue", "lines"))
            .withColumn("region_avg_sales", ratio(F.sum("revenue").over(region), F.sum("lines").over(region)))
            .select("category", "region", "revenue", "pair_avg_sales", "region_avg_sales",
                    (F.col("pair_avg_sales") - F.col("region_avg_sales")).alias("diff")))


def category_year_view(rows: DataFrame, from_year: int = 2022, segment: str = "Corporate",
                       min_customers: int = 2) -> DataFrame:
    """One view through the full order: context filter, FIXED, dimension filter, measure filter, table calc.

    ``rows`` carry ``category`` and the customer's current ``segment``; guest rows are left out.
    """
    per_year = Window.partitionBy("cohort_year")
    out = view(rows.filter(F.col("customer_id").isNotNull()), ["category", "cohort_year"],
               {"revenue": F.sum("sales"), "customers": F.countDistinct("customer_id")},
               context_filter=F.col("order_date") >= F.lit(dt.date(from_year, 1, 1)),
               fixed={"cohort_year": (["customer_id"], F.min(F.year("order_date")).cast("int"))},
               dimension_filter=F.col("segment") == F.lit(segment),
               measure_filter=F.col("customers") >= min_customers,
               table_calcs={"cohort_share": ratio("revenue", F.sum("revenue").over(per_year))})
    return out.select("category", "cohort_year", "revenue", "customers", "cohort_share")


def region_customer_value(rows: DataFrame) -> DataFrame:
    """Mean lifetime value of each region's customers, each customer counted once per region."""
    member = F.col("customer_id").isNotNull()
    spent = rows.groupBy("region", "customer_id").agg(F.sum("sales").alias("revenue"))
    value = F.sum("revenue").over(Window.partitionBy("customer_id"))  # over one row per region
    return (spent.withColumn("_value", F.when(member, value.cast("double")))
            .groupBy("region")
            .agg(F.count("customer_id").alias("customers"), F.avg("_value").alias("avg_customer_value"),
                 F.sum("revenue").cast("decimal(28,2)").alias("region_revenue")))


def clv_histogram(ltv: DataFrame, width: int = 1000) -> DataFrame:
    """Customers per fixed-width lifetime-value bin, lower edge included."""
    start = (F.floor(F.col("lifetime_value") / F.lit(width)) * F.lit(width)).cast("decimal(28,2)")
    return (ltv.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("customers"))
            .select("bin_start", (F.col("bin_start") + F.lit(width)).cast("decimal(28,2)").alias("bin_end"),
                    "customers"))


def clv_quantiles_approx(ltv: DataFrame, probabilities=CLV_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate lifetime-value quantiles with rank error at most ``n / accuracy``.

    ``percentile_approx`` merges fixed-size per-task summaries, so no task sorts the
    whole column.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (ltv.agg(F.percentile_approx("lifetime_value", probs, accuracy).alias("_v"),
                    F.count(F.lit(1)).alias("customers"))
            .select(F.posexplode("_v").alias("_i", "value"), "customers")
            .select(probs[F.col("_i")].alias("p"), F.col("value").cast("decimal(28,2)").alias("value"),
                    "customers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the plans above.

_CAT_REGION = f"""{CLEAN_SALES_CTE},
rows AS (SELECT c.*, p.category, g.region FROM clean c
         LEFT JOIN product_dimension p USING (product_id) LEFT JOIN geography_dimension g USING (geography_id))"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT customer_id, SUM(sales) AS lifetime_value, COUNT(DISTINCT order_id) AS orders,
       MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CLV_HISTOGRAM_SQL = f"""WITH {CLEAN_SALES_CTE},
ltv AS (SELECT customer_id, SUM(sales) AS v FROM clean WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT (1000 * FLOOR(v / 1000))::DECIMAL(28,2) AS bin_start, (1000 * FLOOR(v / 1000) + 1000)::DECIMAL(28,2) AS bin_end,
       COUNT(*) AS customers
FROM ltv GROUP BY 1, 2"""

REGION_CUSTOMER_VALUE_SQL = f"""WITH {_CAT_REGION},
ltv AS (SELECT customer_id, SUM(sales) AS v FROM clean WHERE customer_id IS NOT NULL GROUP BY 1),
members AS (SELECT DISTINCT region, customer_id FROM rows WHERE customer_id IS NOT NULL),
per AS (SELECT m.region, COUNT(*) AS customers, AVG(l.v::DOUBLE) AS avg_customer_value
        FROM members m JOIN ltv l USING (customer_id) GROUP BY m.region),
rev AS (SELECT region, SUM(sales) AS region_revenue FROM rows GROUP BY region)
SELECT r.region, COALESCE(p.customers, 0) AS customers, p.avg_customer_value, r.region_revenue
FROM rev r LEFT JOIN per p ON p.region IS NOT DISTINCT FROM r.region"""

LOD_FIXED_FILTERED_VIEW_SQL = f"""WITH {_CAT_REGION},
ctx AS (SELECT * FROM rows WHERE order_date >= DATE '2023-01-01' AND customer_id IS NOT NULL),
fixed AS (SELECT customer_id, SUM(sales) AS fixed_customer_revenue FROM ctx GROUP BY 1),
tech AS (SELECT customer_id, SUM(sales) AS technology_revenue FROM ctx WHERE category = 'Technology' GROUP BY 1)
SELECT t.customer_id, technology_revenue, fixed_customer_revenue,
       technology_revenue::DOUBLE / NULLIF(fixed_customer_revenue::DOUBLE, 0) AS technology_share
FROM tech t JOIN fixed f USING (customer_id)"""

LOD_INCLUDE_REGION_SQL = f"""WITH {_CAT_REGION},
inner_level AS (SELECT category, region, SUM(sales) AS r FROM rows GROUP BY 1, 2)
SELECT category, COUNT(*) AS regions, AVG(r::DOUBLE) AS avg_region_revenue, SUM(r) AS revenue
FROM inner_level GROUP BY category"""

LOD_EXCLUDE_CATEGORY_SQL = f"""WITH {_CAT_REGION},
pairs AS (SELECT category, region, SUM(sales) AS revenue, AVG(sales::DOUBLE) AS pair_avg_sales FROM rows GROUP BY 1, 2),
reg AS (SELECT region, AVG(sales::DOUBLE) AS region_avg_sales FROM rows GROUP BY 1)
SELECT p.category, p.region, p.revenue, p.pair_avg_sales, r.region_avg_sales,
       p.pair_avg_sales - r.region_avg_sales AS diff
FROM pairs p JOIN reg r ON p.region IS NOT DISTINCT FROM r.region"""

CATEGORY_YEAR_VIEW_SQL = f"""WITH {HISTORY_CTE},{_CAT_REGION},
ctx AS (SELECT r.*, h.segment FROM rows r LEFT JOIN history h ON h.customer_id = r.customer_id AND h.is_current
        WHERE r.customer_id IS NOT NULL AND r.order_date >= DATE '2022-01-01'),
cohort AS (SELECT customer_id, MIN(YEAR(order_date))::INT AS cohort_year FROM ctx GROUP BY 1),
view AS (SELECT category, cohort_year, SUM(sales) AS revenue, COUNT(DISTINCT customer_id) AS customers
         FROM ctx JOIN cohort USING (customer_id) WHERE segment = 'Corporate'
         GROUP BY 1, 2 HAVING COUNT(DISTINCT customer_id) >= 2)
SELECT category, cohort_year, revenue, customers,
       revenue::DOUBLE / SUM(revenue::DOUBLE) OVER (PARTITION BY cohort_year) AS cohort_share
FROM view"""

REGION_CATEGORY_VIEW_SQL = f"""WITH {CLEAN_SALES_CTE},
ctx AS (SELECT c.*, p.category, g.region, g.state FROM clean c LEFT JOIN product_dimension p USING (product_id)
        LEFT JOIN geography_dimension g USING (geography_id) WHERE customer_id IS NOT NULL AND YEAR(order_date) >= 2023),
fixed AS (SELECT customer_id, SUM(sales) AS total FROM ctx GROUP BY 1),
rows AS (SELECT * FROM ctx JOIN fixed USING (customer_id) WHERE ship_mode = 'Standard Class'),
people AS (SELECT region, category, AVG(total::DOUBLE) AS customer_value
           FROM (SELECT DISTINCT region, category, customer_id, total FROM rows) GROUP BY 1, 2),
states AS (SELECT region, category, AVG(s::DOUBLE) AS state_average
           FROM (SELECT region, category, state, SUM(sales) AS s FROM rows GROUP BY 1, 2, 3) GROUP BY 1, 2),
regions AS (SELECT region, AVG(sales::DOUBLE) AS region_line_average FROM rows GROUP BY 1),
view AS (SELECT region, category, SUM(sales) AS revenue FROM rows GROUP BY 1, 2
         HAVING SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) > 0.10)
SELECT v.region, v.category, revenue, customer_value, state_average, region_line_average,
       RANK() OVER (PARTITION BY v.region ORDER BY revenue DESC)::INT AS region_rank, AVG(revenue::DOUBLE) OVER () AS reference_line
FROM view v JOIN people p ON p.region IS NOT DISTINCT FROM v.region AND p.category IS NOT DISTINCT FROM v.category
JOIN states s ON s.region IS NOT DISTINCT FROM v.region AND s.category IS NOT DISTINCT FROM v.category
JOIN regions r ON r.region IS NOT DISTINCT FROM v.region"""
