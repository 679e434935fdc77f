"""Star-schema views of the clean fact: as-of customer keys, the widened fact, segment moves.

The as-of lookup is an equi-join on ``customer_id`` with a range condition on the
version interval.  A customer has a handful of versions, so each fact row meets
at most that many candidates; the hot wholesale account's rows are split across
tasks by adaptive execution's skew-join handling rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.lookups import lookup
from shopstar.warehouse import HISTORY_CTE, KEYED_CTE

FACT_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_id", "geography_id", "campaign_id",
    "quantity", "sales", "profit", "discount", "ship_mode", "loaded_at",
    "customer_sk", "product_sk", "geography_sk", "campaign_sk",
]


def lookup_as_of(sales: DataFrame, history: DataFrame, columns: list[str], date_col: str = "order_date") -> DataFrame:
    """``sales`` with ``columns`` of the customer version in force on ``date_col``.

    The version matches when ``effective_start_date <= date < effective_end_date``;
    a sale on a change date takes the new version.  Intervals of one customer do
    not overlap, so no sale gains rows; unmatched sales get nulls.
    """
    versions = history.select(F.col("customer_id").alias("_cid"), F.col("effective_start_date").alias("_from"),
                              F.col("effective_end_date").alias("_to"), *columns)
    cond = ((sales["customer_id"] == versions["_cid"]) & (versions["_from"] <= sales[date_col])
            & (sales[date_col] < versions["_to"]))
    return sales.join(versions, cond, "left").drop("_cid", "_from", "_to")


def key_as_of(sales: DataFrame, history: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Sales with the customer key of the version in force on ``date_col``.

    ``sales`` need no customer key yet. A second lookup by customer beside this one would keep
    Spark from splitting the rows of a very large account.
    """
    return lookup_as_of(sales.drop("customer_sk"), history, ["customer_sk"], date_col).select(*FACT_COLUMNS)


def star_sales(rows: DataFrame, current_customers: DataFrame, products: DataFrame, geographies: DataFrame,
               campaigns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clean sales rows with the keys and attributes of every dimension, each joined once."""
    wide = lookup(rows, current_customers, "customer_id", ["customer_sk", "segment", "customer_name"])
    wide = lookup(wide, products, "product_id", ["product_sk", "category", "sub_category", "product_name"])
    wide = lookup(wide, geographies, "geography_id", ["geography_sk", "country", "region", "state", "city"])
    wide = lookup(wide, campaigns, "campaign_id", ["campaign_sk", "campaign_name", "campaign_type"])
    wide = lookup(wide, calendar, "order_date", ["year", "quarter", "month"], dim_on="calendar_date")
    return wide.select(*FACT_COLUMNS, "segment", "customer_name", "category", "sub_category",
                       "product_name", "country", "region", "state", "city", "campaign_name",
                       "campaign_type", "year", "quarter", "month")


def segment_migration(history: DataFrame) -> DataFrame:
    """Moves between consecutive versions per (year of the move, from, to segment)."""
    w = Window.partitionBy("customer_id").orderBy("version")
    moves = (history.select("customer_id", "version", "segment", "effective_start_date",
                            F.lag("segment").over(w).alias("from_segment"),
                            F.lag("version").over(w).alias("_prev_version"))
             .filter(F.col("_prev_version") == F.col("version") - 1))
    return (moves.groupBy(F.year("effective_start_date").alias("change_year"), "from_segment",
                          F.col("segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("customer_id").alias("customers")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the plans above.

SALES_AS_OF_CUSTOMER_KEYS_SQL = f"""WITH {KEYED_CTE}
SELECT s.order_id, s.order_date, s.customer_id, s.product_id, s.geography_id, s.campaign_id, s.quantity, s.sales,
       s.profit, s.discount, s.ship_mode, s.loaded_at, h.customer_sk, s.product_sk, s.geography_sk, s.campaign_sk
FROM clean_keyed s LEFT JOIN history h ON h.customer_id = s.customer_id
     AND h.effective_start_date <= s.order_date AND s.order_date < h.effective_end_date"""

STAR_SALES_SQL = f"""WITH {KEYED_CTE}
SELECT s.*, h.segment, h.customer_name, p.category, p.sub_category, p.product_name, g.country, g.region, g.state,
       g.city, m.campaign_name, m.campaign_type, t.year, t.quarter, t.month
FROM clean_keyed s
LEFT JOIN history h ON h.customer_sk = s.customer_sk LEFT JOIN products p ON p.product_sk = s.product_sk
LEFT JOIN geographies g ON g.geography_sk = s.geography_sk LEFT JOIN campaigns m ON m.campaign_sk = s.campaign_sk
LEFT JOIN calendar t ON t.calendar_date = s.order_date"""

SEGMENT_MIGRATION_SQL = f"""WITH {HISTORY_CTE},
moves AS (SELECT a.customer_id, YEAR(b.effective_start_date)::INT AS change_year, a.segment AS from_segment,
                 b.segment AS to_segment
          FROM history a JOIN history b ON a.customer_id = b.customer_id AND b.version = a.version + 1)
SELECT change_year, from_segment, to_segment, COUNT(*) AS moves, COUNT(DISTINCT customer_id) AS customers
FROM moves GROUP BY 1, 2, 3"""
