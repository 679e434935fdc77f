"""Dashboard tables: KPI cards, trends, drill-downs, breakdowns and rankings.

Every function takes clean sales (keyed where dimension attributes are needed) and
returns a small aggregate.  Sums of ``decimal(18,2)`` money stay exact
``decimal(28,2)``; ratios are doubles of exact sums.  Aggregations combine
map-side before their shuffle, so the hot wholesale account never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.functions.columns import month_start, ratio
from shopstar.operators.lookups import lookup
from shopstar.warehouse import CLEAN_SALES_CTE, PRODUCTS_CTE

ORGANIC_LABEL = "Organic / No Campaign"


def kpi_cards(sales: DataFrame) -> DataFrame:
    """One row: revenue, profit, exact distinct orders and customers, AOV and margin."""
    return (sales.agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                      F.countDistinct("order_id").alias("orders"),
                      F.countDistinct("customer_id").alias("customers"))
            .select("revenue", "profit", "orders", "customers",
                    ratio("revenue", "orders").alias("avg_order_value"),
                    ratio("profit", "revenue").alias("profit_margin")))


def kpi_cards_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """KPI cards with HyperLogLog++ distinct counts (relative standard deviation ``rsd``).

    Exact money sums and a single pass with no distinct shuffle: each task keeps a
    fixed-size sketch per count, whatever the data size.
    """
    return (sales.agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                      F.approx_count_distinct("order_id", rsd).alias("orders_estimate"),
                      F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
            .select("revenue", "profit", "orders_estimate", "customers_estimate",
                    ratio("revenue", "orders_estimate").alias("avg_order_value"),
                    ratio("profit", "revenue").alias("profit_margin")))


def every_month(per_month: DataFrame, keys: list[str], zeros: dict[str, Column]) -> DataFrame:
    """``per_month`` with a row for every ``keys`` and month from its first month to its last.

    ``zeros`` names the value columns and what they hold in added months.  ``per_month`` has one
    row per ``keys`` and month, so the calendar bounds its rows and each key's map of months.
    """
    whole = Window.partitionBy()
    spanned = per_month.filter(F.col("month").isNotNull()).select(
        *keys, F.struct("month", F.struct(*zeros)).alias("_entry"),
        F.min("month").over(whole).alias("_from"), F.max("month").over(whole).alias("_to"))
    dense = (spanned.groupBy(*keys).agg(F.map_from_entries(F.collect_list("_entry")).alias("_known"),
                                        F.min("_from").alias("_from"), F.max("_to").alias("_to"))
             .select(*keys, "_known", F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("month")))
    found = F.try_element_at("_known", F.col("month"))
    return dense.select(*keys, "month", *[F.coalesce(found[c], zero).alias(c) for c, zero in zeros.items()])


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue, profit, orders and lines for every month of the order span, gaps as zeros."""
    per_month = (sales.groupBy(month_start("order_date").alias("month"))
                 .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                      F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")))
    money, none = F.lit(0).cast("decimal(28,2)"), F.lit(0).cast("long")
    return every_month(per_month, [], {"revenue": money, "profit": money, "orders": none, "lines": none})


def path_totals(rows: DataFrame, hierarchy: list[str], item: str, name: str, sums: tuple[str, ...] = ()) -> DataFrame:
    """One row per lowest level of ``hierarchy``: the ``sums``, and new items for each number of levels.

    ``name`` followed by k counts the items that have no earlier row with the same first k levels,
    so these counts add up to distinct items at level k. Null items are not counted.
    """
    per_item = rows.groupBy(item, *hierarchy).agg(F.count(F.lit(1)).alias("_n"), *(F.sum(c).alias(c) for c in sums))
    sorted_paths = Window.partitionBy(item).orderBy(*hierarchy)
    new = F.row_number().over(sorted_paths) == 1
    firsts = [new]
    for column in hierarchy:
        new = new | ~F.col(column).eqNullSafe(F.lag(column).over(sorted_paths))
        firsts.append(new)
    marked = per_item.select(*hierarchy, *sums, *((F.col(item).isNotNull() & first).alias(f"{name}{k}") for k, first in enumerate(firsts)))
    return marked.groupBy(*hierarchy).agg(*(F.sum(c).alias(c) for c in sums), *(F.count_if(F.col(f"{name}{k}")).alias(f"{name}{k}") for k in range(len(firsts))))


def drill_down(rows: DataFrame, hierarchy: list[str], distinct: dict[str, str] | None = None) -> DataFrame:
    """Totals at every level of ``hierarchy`` (a rollup), with ``level`` = columns grouped.

    ``distinct`` names further columns by what they count: distinct values of a column.
    Sales become one row per lowest level before the rollup, which so never copies sales rows.
    ``level`` is computed from ``grouping_id`` so a real null value at the lowest
    level is told apart from a subtotal row.
    """
    depth = len(hierarchy)
    counts = {"orders": "order_id"} | (distinct or {})
    paths = path_totals(rows, hierarchy, "order_id", "orders", ("sales", "profit"))
    for name, item in (distinct or {}).items():
        paths = paths.unionByName(path_totals(rows, hierarchy, item, name), allowMissingColumns=True)
    sums = [F.sum(c).cast("decimal(28,2)").alias(n) for c, n in (("sales", "revenue"), ("profit", "profit"))]
    rolled = paths.rollup(*hierarchy).agg(*sums, *(F.sum(f"{name}{k}").alias(f"{name}{k}") for name in counts for k in range(depth + 1)),
                                          F.grouping_id().alias("_gid"))
    level = F.lit(depth)
    for i in range(depth):
        level = level - F.col("_gid").bitwiseAND(F.lit(1 << i)).cast("boolean").cast("int")
    rolled = rolled.withColumn("level", level.cast("int"))
    at_level = [F.get(F.array(*(f"{name}{k}" for k in range(depth + 1))), F.col("level")).alias(name) for name in counts]
    return rolled.select("level", *hierarchy, "revenue", "profit", *at_level, ratio("profit", "revenue").alias("profit_margin"))


def calendar_drill_down(sales: DataFrame) -> DataFrame:
    rows = sales.select("order_id", "customer_id", "sales", "profit",
                        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                        F.month("order_date").alias("month"))
    return drill_down(rows, ["year", "quarter", "month"],
                      {"customers": "customer_id"})


def category_breakdown(rows: DataFrame) -> DataFrame:
    """Treemap rows (``rows`` carry ``category``): revenue, profit, share of all revenue, margin."""
    per = rows.groupBy("category").agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"))
    total = Window.partitionBy()
    return per.select("category", "revenue", "profit",
                      ratio("revenue", F.sum("revenue").over(total)).alias("revenue_share"),
                      ratio("profit", "revenue").alias("profit_margin"))


def regional_sales(rows: DataFrame) -> DataFrame:
    """Revenue, profit, orders and margin per ``region`` of ``rows``."""
    return (rows.groupBy("region")
            .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                 F.countDistinct("order_id").alias("orders"))
            .withColumn("profit_margin", ratio("profit", "revenue")))


def product_totals(sales: DataFrame, by: list[str]) -> DataFrame:
    return (sales.groupBy(*by, "product_id")
            .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                 F.sum("quantity").alias("units")))


def top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest revenue, ties by product_id; ``rank`` 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so only
    ``n`` rows per task travel.
    """
    top = product_totals(sales, []).orderBy(F.col("revenue").desc(), "product_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), "product_id")).cast("int"))
    named = lookup(ranked, products, "product_id", ["product_name"])
    return named.select("rank", "product_id", "product_name", "revenue", "profit", "units")


def top_n_per_group(df: DataFrame, groups: list[str], order: list, n: int, tiebreak: str) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (then ``tiebreak``), with ``rank`` 1..n.

    Spark applies the limit within each partition before the shuffle, so a large group
    sends at most ``n`` rows per task.
    """
    ranks = Window.partitionBy(*groups).orderBy(*order, F.col(tiebreak).asc())
    return df.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= n)


def top_products_by_region(rows: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` products by revenue within each ``region`` of ``rows`` (null region is its own group)."""
    totals = product_totals(rows, ["region"])
    return (top_n_per_group(totals, ["region"], [F.col("revenue").desc()], n, "product_id")
            .select("region", "rank", "product_id", "revenue", "profit", "units"))


def campaign_label() -> Column:
    """A campaign's name, its id where the name is unknown, or the label of sales without a campaign."""
    return (F.when(F.col("campaign_id").isNull(), F.lit(ORGANIC_LABEL))
            .otherwise(F.coalesce("campaign_name", "campaign_id")))


def campaign_revenue(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Revenue per campaign; null campaign is organic, unknown ids keep their id as label."""
    per = (sales.groupBy("campaign_id")
           .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                F.countDistinct("order_id").alias("orders")))
    named = lookup(per, campaigns, "campaign_id", ["campaign_name", "campaign_type"])
    total = Window.partitionBy()
    return named.select(
        "campaign_id", campaign_label().alias("campaign_label"), "campaign_type", "revenue", "profit", "orders",
        ratio("revenue", F.sum("revenue").over(total)).alias("revenue_share"))


def campaign_lift(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Revenue per campaign type against organic revenue in the same months and regions.

    ``rows`` are clean sales carrying ``region``.  Sales are first summed per cell, a
    (month, region, channel) triple where the channel is organic (no campaign) or a
    campaign type; campaign ids missing from ``campaigns`` form the null type, so no
    revenue is left out.  Each campaign-type cell is then paired with the organic cell
    of the same month and region (a null region pairs with the null region), and the
    paired cells give the type's order value and revenue against the organic baseline.
    Order counts are distinct orders per cell, summed over cells.

    One aggregation over the fact, combined map-side; everything after it works on
    the cell table, whose size is months x regions x types however large the fact.
    """
    typed = lookup(rows, campaigns, "campaign_id", ["campaign_type"])
    cells = (typed.groupBy(F.col("campaign_id").isNull().alias("_organic"), "campaign_type",
                           month_start("order_date").alias("month"), "region")
             .agg(F.sum("sales").alias("revenue"), F.countDistinct("order_id").alias("orders")))
    # The organic figures of each cell's (month, region) ride along as window values, so the
    # fact is scanned once; a self-join of the cells would be split into two fact scans.
    same_cell = Window.partitionBy("month", "region")
    paired = (cells
              .withColumn("_org_revenue", F.max(F.when(F.col("_organic"), F.col("revenue"))).over(same_cell))
              .withColumn("_org_orders", F.max(F.when(F.col("_organic"), F.col("orders"))).over(same_cell))
              .withColumn("_matched", F.max(F.col("_organic")).over(same_cell))
              .filter(~F.col("_organic")))
    matched = F.col("_matched")
    per_type = paired.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("cells"), F.count(F.when(matched, F.lit(1))).alias("matched_cells"),
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"),
        F.sum(F.when(matched, F.col("revenue"))).alias("matched_revenue"),
        F.sum(F.when(matched, F.col("orders"))).alias("matched_orders"),
        F.sum("_org_revenue").alias("organic_revenue"), F.sum("_org_orders").alias("organic_orders"))
    aov = ratio("matched_revenue", "matched_orders")
    organic_aov = ratio("organic_revenue", "organic_orders")
    return per_type.select(
        "campaign_type", "cells", "matched_cells", "revenue", "orders", "matched_revenue", "matched_orders",
        "organic_revenue", "organic_orders", aov.alias("avg_order_value"),
        organic_aov.alias("organic_avg_order_value"), (aov / organic_aov - 1).alias("aov_lift"),
        ratio("matched_revenue", "organic_revenue").alias("revenue_vs_organic"))


def ship_mode_performance(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("ship_mode")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                 F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                 F.avg(F.col("profit").cast("double")).alias("avg_profit"))
            .select("ship_mode", "lines", "orders", "revenue", "profit", "avg_profit",
                    ratio("profit", "revenue").alias("profit_margin")))


def revenue_growth(sales: DataFrame) -> DataFrame:
    """Quarterly revenue with same-quarter-last-year growth and share of its year."""
    q = (sales.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
         .agg(F.sum("sales").alias("revenue")))
    yearly = Window.partitionBy("year")
    year_before = Window.partitionBy("quarter").orderBy("year").rangeBetween(-1, -1)
    return (q.withColumn("prior_revenue", F.max("revenue").over(year_before))
            .select("year", "quarter", "revenue", "prior_revenue",
                    (ratio("revenue", "prior_revenue") - 1).alias("yoy_growth"),
                    ratio("revenue", F.sum("revenue").over(yearly)).alias("year_share")))


def monthly_sales_signups_blend(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue and orders (primary) beside monthly signups (secondary), on sales months."""
    primary = (sales.groupBy(month_start("order_date").alias("month"))
               .agg(F.sum("sales").alias("revenue"), F.countDistinct("order_id").alias("orders")))
    secondary = (customers.groupBy(month_start("signup_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("signups")))
    return primary.join(secondary, "month", "left").select("month", "revenue", "orders", "signups")


def segment_revenue(rows: DataFrame) -> DataFrame:
    """Revenue, profit, orders and customers per (segment, order year).

    ``rows`` carry the ``segment`` to report under, so the caller decides between
    each customer's current segment and the one in force on the order date.
    """
    return (rows.groupBy("segment", F.year("order_date").cast("int").alias("year"))
            .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                 F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("customer_id").alias("customers")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the plans above.

KPI_CARDS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT SUM(sales) AS revenue, SUM(profit) AS profit, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       SUM(sales)::DOUBLE / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value,
       SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM clean"""

MONTHLY_SALES_SQL = f"""WITH {CLEAN_SALES_CTE},
span AS (SELECT UNNEST(GENERATE_SERIES(DATE_TRUNC('month', MIN(order_date)), DATE_TRUNC('month', MAX(order_date)),
                                       INTERVAL 1 MONTH))::DATE AS month FROM clean),
per AS (SELECT DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales) AS revenue, SUM(profit) AS profit,
               COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines FROM clean GROUP BY 1)
SELECT s.month, COALESCE(revenue, 0) AS revenue, COALESCE(profit, 0) AS profit, COALESCE(orders, 0) AS orders,
       COALESCE(lines, 0) AS lines
FROM span s LEFT JOIN per p ON s.month = p.month"""

PRODUCT_DRILL_DOWN_SQL = f"""WITH {CLEAN_SALES_CTE},{PRODUCTS_CTE},
rows AS (SELECT c.*, p.category, p.sub_category FROM clean c LEFT JOIN products p USING (product_id))
SELECT (2 - GROUPING(category) - GROUPING(sub_category))::INT AS level, category, sub_category,
       SUM(sales) AS revenue, SUM(profit) AS profit, COUNT(DISTINCT order_id) AS orders,
       SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM rows GROUP BY ROLLUP (category, sub_category)"""

GEOGRAPHY_DRILL_DOWN_SQL = f"""WITH {CLEAN_SALES_CTE},
rows AS (SELECT c.*, g.country, g.region, g.state, g.city
         FROM clean c LEFT JOIN geography_dimension g USING (geography_id))
SELECT (4 - GROUPING(country) - GROUPING(region) - GROUPING(state) - GROUPING(city))::INT AS level,
       country, region, state, city, SUM(sales) AS revenue, SUM(profit) AS profit,
       COUNT(DISTINCT order_id) AS orders, SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM rows GROUP BY ROLLUP (country, region, state, city)"""

CALENDAR_DRILL_DOWN_SQL = f"""WITH {CLEAN_SALES_CTE},
rows AS (SELECT *, YEAR(order_date)::INT AS year, QUARTER(order_date)::INT AS quarter,
                MONTH(order_date)::INT AS month FROM clean)
SELECT (3 - GROUPING(year) - GROUPING(quarter) - GROUPING(month))::INT AS level, year, quarter, month,
       SUM(sales) AS revenue, SUM(profit) AS profit, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers,
       SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM rows GROUP BY ROLLUP (year, quarter, month)"""

CATEGORY_BREAKDOWN_SQL = f"""WITH {CLEAN_SALES_CTE},
rows AS (SELECT c.*, p.category FROM clean c LEFT JOIN product_dimension p USING (product_id))
SELECT category, SUM(sales) AS revenue, SUM(profit) AS profit,
       SUM(sales)::DOUBLE / (SELECT SUM(sales)::DOUBLE FROM clean) AS revenue_share,
       SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM rows GROUP BY category"""

REGIONAL_SALES_SQL = f"""WITH {CLEAN_SALES_CTE},
rows AS (SELECT c.*, g.region FROM clean c LEFT JOIN geography_dimension g USING (geography_id))
SELECT region, SUM(sales) AS revenue, SUM(profit) AS profit, COUNT(DISTINCT order_id) AS orders,
       SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM rows GROUP BY region"""

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_SALES_CTE},
totals AS (SELECT product_id, SUM(sales) AS revenue, SUM(profit) AS profit, SUM(quantity) AS units
           FROM clean GROUP BY product_id)
SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id)::INT AS rank, t.product_id, p.product_name,
       revenue, profit, units
FROM totals t LEFT JOIN product_dimension p USING (product_id)
QUALIFY rank <= 10"""

TOP_PRODUCTS_BY_REGION_SQL = f"""WITH {CLEAN_SALES_CTE},
rows AS (SELECT c.*, g.region FROM clean c LEFT JOIN geography_dimension g USING (geography_id)),
totals AS (SELECT region, product_id, SUM(sales) AS revenue, SUM(profit) AS profit, SUM(quantity) AS units
           FROM rows GROUP BY region, product_id)
SELECT region, ROW_NUMBER() OVER (PARTITION BY region ORDER BY revenue DESC, product_id)::INT AS rank,
       product_id, revenue, profit, units
FROM totals QUALIFY rank <= 5"""

CAMPAIGN_REVENUE_SQL = f"""WITH {CLEAN_SALES_CTE},
per AS (SELECT campaign_id, SUM(sales) AS revenue, SUM(profit) AS profit, COUNT(DISTINCT order_id) AS orders
        FROM clean GROUP BY campaign_id)
SELECT p.campaign_id,
       CASE WHEN p.campaign_id IS NULL THEN 'Organic / No Campaign'
            ELSE COALESCE(m.campaign_name, p.campaign_id) END AS campaign_label,
       m.campaign_type, revenue, profit, orders,
       revenue::DOUBLE / (SELECT SUM(sales)::DOUBLE FROM clean) AS revenue_share
FROM per p LEFT JOIN marketing_dimension m ON p.campaign_id = m.campaign_id"""

CAMPAIGN_LIFT_SQL = f"""WITH {CLEAN_SALES_CTE},
rows AS (SELECT c.*, g.region, m.campaign_type FROM clean c
         LEFT JOIN geography_dimension g ON c.geography_id = g.geography_id
         LEFT JOIN marketing_dimension m ON c.campaign_id = m.campaign_id),
cells AS (SELECT campaign_id IS NULL AS organic, campaign_type, DATE_TRUNC('month', order_date)::DATE AS month,
                 region, SUM(sales) AS revenue, COUNT(DISTINCT order_id) AS orders
          FROM rows GROUP BY 1, 2, 3, 4),
paired AS (SELECT p.*, o.month AS org_month, o.revenue AS org_revenue, o.orders AS org_orders
           FROM (SELECT * FROM cells WHERE NOT organic) p
           LEFT JOIN (SELECT * FROM cells WHERE organic) o
             ON p.month = o.month AND p.region IS NOT DISTINCT FROM o.region),
t AS (SELECT campaign_type, COUNT(*) AS cells, COUNT(org_month) AS matched_cells, SUM(revenue) AS revenue,
             SUM(orders) AS orders,
             SUM(CASE WHEN org_month IS NOT NULL THEN revenue END) AS matched_revenue,
             SUM(CASE WHEN org_month IS NOT NULL THEN orders END) AS matched_orders,
             SUM(org_revenue) AS organic_revenue, SUM(org_orders) AS organic_orders
      FROM paired GROUP BY campaign_type)
SELECT *, matched_revenue::DOUBLE / NULLIF(matched_orders::DOUBLE, 0) AS avg_order_value,
       organic_revenue::DOUBLE / NULLIF(organic_orders::DOUBLE, 0) AS organic_avg_order_value,
       (matched_revenue::DOUBLE / NULLIF(matched_orders::DOUBLE, 0))
         / (organic_revenue::DOUBLE / NULLIF(organic_orders::DOUBLE, 0)) - 1 AS aov_lift,
       matched_revenue::DOUBLE / NULLIF(organic_revenue::DOUBLE, 0) AS revenue_vs_organic
FROM t"""

SHIP_MODE_PERFORMANCE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT ship_mode, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, SUM(sales) AS revenue,
       SUM(profit) AS profit, AVG(profit::DOUBLE) AS avg_profit,
       SUM(profit)::DOUBLE / NULLIF(SUM(sales)::DOUBLE, 0) AS profit_margin
FROM clean GROUP BY ship_mode"""

REVENUE_GROWTH_SQL = f"""WITH {CLEAN_SALES_CTE},
q AS (SELECT YEAR(order_date)::INT AS year, QUARTER(order_date)::INT AS quarter, SUM(sales) AS revenue
      FROM clean GROUP BY 1, 2)
SELECT a.year, a.quarter, a.revenue, b.revenue AS prior_revenue,
       a.revenue::DOUBLE / NULLIF(b.revenue::DOUBLE, 0) - 1 AS yoy_growth,
       a.revenue::DOUBLE / SUM(a.revenue::DOUBLE) OVER (PARTITION BY a.year) AS year_share
FROM q a LEFT JOIN q b ON b.year = a.year - 1 AND b.quarter = a.quarter"""

MONTHLY_SALES_SIGNUPS_BLEND_SQL = f"""WITH {CLEAN_SALES_CTE},
p AS (SELECT DATE_TRUNC('month', order_date)::DATE AS month, SUM(sales) AS revenue,
             COUNT(DISTINCT order_id) AS orders FROM clean GROUP BY 1),
s AS (SELECT DATE_TRUNC('month', signup_date)::DATE AS month, COUNT(*) AS signups
      FROM customer_dimension GROUP BY 1)
SELECT p.month, revenue, orders, signups FROM p LEFT JOIN s USING (month)"""
