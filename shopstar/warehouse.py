"""The warehouse: clean star-schema tables derived lazily from the raw inputs.

``Warehouse(spark, source_dir)`` opens the seven raw tables with their declared
schemas and exposes every derived table as a DataFrame plan.  Nothing runs until an
action; each query pulls in only the tables it needs (queries over sales alone
never join the dimensions).  ``write_all`` persists the seven clean tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions.columns import round_even
from shopstar.operators.cleaning import clean_customers, clean_products, clean_sales_rows
from shopstar.operators.dimensions import (
    accepted_change_ids,
    history_versions,
    key_dimension,
    screen_changes,
)
from shopstar.operators.lookups import lookup
from shopstar.sources.tables import load_raw_tables

SALES_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_id", "geography_id", "campaign_id",
    "quantity", "sales", "profit", "discount", "ship_mode", "loaded_at",
]
KEY_COLUMNS = ["customer_sk", "product_sk", "geography_sk", "campaign_sk"]
CLEAN_SALES_COLUMNS = SALES_COLUMNS + KEY_COLUMNS

SUMMARY_COLUMNS = [
    "customer_id", "total_orders", "total_quantity", "total_sales", "total_profit",
    "avg_discount", "first_order_date", "last_order_date", "avg_order_value", "customer_sk",
]


def key_lines(rows: DataFrame, products: DataFrame, geographies: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach every surrogate key but the customer's, which depends on the version wanted."""
    keyed = lookup(rows, products, "product_id", ["product_sk"])
    keyed = lookup(keyed, geographies, "geography_id", ["geography_sk"])
    return lookup(keyed, campaigns, "campaign_id", ["campaign_sk"])


def key_sales(rows: DataFrame, current_customers: DataFrame, products: DataFrame,
              geographies: DataFrame, campaigns: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Attach the four surrogate keys to clean sales rows; no row is added or dropped.

    Customers come first, as their many rows are moved for it, best without further columns.
    ``carry`` names extra columns of ``rows`` kept after the sixteen fact columns.
    """
    keyed = lookup(rows, current_customers, "customer_id", ["customer_sk"])
    return key_lines(keyed, products, geographies, campaigns).select(*CLEAN_SALES_COLUMNS, *carry)


def exact_mean(total: str, count, scale: int):
    """Nearest double of ``total / count`` for a decimal ``total`` with ``scale`` places.

    The total is taken as an integer number of its smallest units and divided once
    in floating point, so the quotient is correctly rounded (unlike dividing a
    rounded double).
    """
    unit = 10 ** scale
    return ((F.col(total) * F.lit(unit)).cast("long").cast("double")
            / (count * F.lit(unit)).cast("double"))


def summarise_customers(clean_sales: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Per-customer transaction summary over clean sales (guest rows left out).

    Sales are reduced to one row per customer, first within each task, and only then meet
    the customer dimension for the key, so a very large account never fills one task.

    Money sums are exact decimals, rounded once at the end; average discount and
    average order value are the nearest doubles of the exact quotients, then rounded.
    """
    totals = (clean_sales.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("sales").alias("_sales"),
                 F.sum("profit").alias("_profit"),
                 F.sum("discount").alias("_discount"),
                 F.count(F.lit(1)).alias("_lines"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))
    return (lookup(totals, current_customers, "customer_id", ["customer_sk"])
            .select("customer_id", "total_orders", "total_quantity",
                    round_even("_sales", 2).alias("total_sales"),
                    round_even("_profit", 2).alias("total_profit"),
                    round_even(exact_mean("_discount", F.col("_lines"), 4), 4).alias("avg_discount"),
                    "first_order_date", "last_order_date",
                    round_even(exact_mean("_sales", F.col("total_orders"), 2), 2).alias("avg_order_value"),
                    "customer_sk"))


class Warehouse:
    """Raw inputs and the clean tables derived from them, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = load_raw_tables(spark, source_dir, fmt=fmt)

    @cached_property
    def last_order_date(self):
        """Latest order date of all sales (copies share their dates, so raw and clean agree)."""
        return self.raw["sales_fact"].agg(F.max("order_date")).first()[0]

    # Cleaned sales without keys: enough for every query that reads sales alone.
    @cached_property
    def clean_rows(self) -> DataFrame:
        return clean_sales_rows(self.raw["sales_fact"])

    @cached_property
    def customers_filled(self) -> DataFrame:
        return clean_customers(self.raw["customer_dimension"])

    @cached_property
    def _screened(self) -> tuple[DataFrame, DataFrame]:
        return screen_changes(self.customers_filled, self.raw["customer_changes"])

    @property
    def change_rejects(self) -> DataFrame:
        return self._screened[1]

    @property
    def accepted_change_ids(self) -> DataFrame:
        return accepted_change_ids(self.customers_filled, self.raw["customer_changes"])

    # The history without its surrogate key: enough for segment lookups by customer_id.
    @cached_property
    def versions(self) -> DataFrame:
        return history_versions(self.customers_filled, self._screened[0])

    @cached_property
    def customer_history(self) -> DataFrame:
        return key_dimension(self.versions, "customer_sk", ["customer_id", "version"])

    @property
    def current_customers(self) -> DataFrame:
        return self.customer_history.filter("is_current")

    @cached_property
    def products_filled(self) -> DataFrame:
        return clean_products(self.raw["product_dimension"])

    @cached_property
    def products(self) -> DataFrame:
        return key_dimension(self.products_filled, "product_sk", ["product_id"])

    @cached_property
    def geographies(self) -> DataFrame:
        return key_dimension(self.raw["geography_dimension"], "geography_sk", ["geography_id"],
                             fixed_size=True)

    @cached_property
    def calendar(self) -> DataFrame:
        return key_dimension(self.raw["time_dimension"], "time_sk", ["calendar_date"],
                             fixed_size=True)

    @cached_property
    def campaigns(self) -> DataFrame:
        return key_dimension(self.raw["marketing_dimension"], "campaign_sk", ["campaign_id"],
                             fixed_size=True)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return key_sales(self.clean_rows, self.current_customers, self.products,
                         self.geographies, self.campaigns)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return summarise_customers(self.clean_rows, self.current_customers)

    def tables(self) -> dict[str, DataFrame]:
        """The seven clean tables by name, in build order."""
        return {
            "sales_fact_clean": self.clean_sales,
            "customer_dimension_scd2": self.customer_history,
            "product_dimension_clean": self.products,
            "geography_dimension_keyed": self.geographies,
            "time_dimension_keyed": self.calendar,
            "marketing_dimension_keyed": self.campaigns,
            "customer_transactions_clean": self.customer_summary,
        }


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the clean tables, over the raw tables as views.
# Other modules build on these common table expressions.

CLEAN_SALES_CTE = """
clean AS (
  SELECT order_id, order_date, customer_id, product_id, geography_id, campaign_id, quantity, sales, profit,
         COALESCE(discount, 0)::DECIMAL(5,4) AS discount, COALESCE(ship_mode, 'Standard Class') AS ship_mode,
         loaded_at
  FROM (SELECT order_id, order_date, customer_id, product_id, geography_id, campaign_id, quantity, sales,
               profit, discount, ship_mode, MIN(loaded_at) AS loaded_at
        FROM sales_fact
        GROUP BY order_id, order_date, customer_id, product_id, geography_id, campaign_id, quantity, sales,
                 profit, discount, ship_mode) d
)"""

PRODUCTS_CTE = """
products AS (
  SELECT ROW_NUMBER() OVER (ORDER BY product_id)::BIGINT AS product_sk, product_id, product_name, category,
         COALESCE(sub_category, 'Uncategorized') AS sub_category, price
  FROM product_dimension
)"""

HISTORY_CTE = """
customers AS (
  SELECT customer_id, customer_name, COALESCE(segment, 'Unknown') AS segment,
         COALESCE(email, 'not_provided@unknown.com') AS email, signup_date
  FROM customer_dimension
),
changes_once AS (SELECT DISTINCT * FROM customer_changes),
accepted AS (
  SELECT ch.customer_id, ch.change_date, ch.segment
  FROM changes_once ch JOIN customers c ON ch.customer_id = c.customer_id
  WHERE ch.change_date > c.signup_date
  QUALIFY ROW_NUMBER() OVER (PARTITION BY ch.customer_id, ch.change_date
                             ORDER BY ch.recorded_at DESC, ch.change_id DESC) = 1
),
events AS (
  SELECT customer_id, signup_date AS start_date, segment FROM customers
  UNION ALL
  SELECT customer_id, change_date, segment FROM accepted
),
kept AS (
  SELECT * FROM events
  QUALIFY LAG(segment) OVER (PARTITION BY customer_id ORDER BY start_date) IS NULL
       OR segment <> LAG(segment) OVER (PARTITION BY customer_id ORDER BY start_date)
),
versions AS (
  SELECT k.customer_id, c.customer_name, k.segment, c.email, c.signup_date,
         k.start_date AS effective_start_date,
         LEAD(k.start_date, 1, DATE '9999-12-31') OVER (PARTITION BY k.customer_id ORDER BY k.start_date)
           AS effective_end_date,
         ROW_NUMBER() OVER (PARTITION BY k.customer_id ORDER BY k.start_date)::INT AS version
  FROM kept k JOIN customers c ON k.customer_id = c.customer_id
),
history AS (
  SELECT ROW_NUMBER() OVER (ORDER BY customer_id, version)::BIGINT AS customer_sk, customer_id, customer_name,
         segment, email, signup_date, effective_start_date, effective_end_date,
         effective_end_date = DATE '9999-12-31' AS is_current, version
  FROM versions
)"""

KEYED_CTE = f"""{HISTORY_CTE},{PRODUCTS_CTE},{CLEAN_SALES_CTE},
geographies AS (SELECT ROW_NUMBER() OVER (ORDER BY geography_id)::BIGINT AS geography_sk, *
                FROM geography_dimension),
campaigns AS (SELECT ROW_NUMBER() OVER (ORDER BY campaign_id)::BIGINT AS campaign_sk, *
              FROM marketing_dimension),
calendar AS (SELECT ROW_NUMBER() OVER (ORDER BY calendar_date)::BIGINT AS time_sk, * FROM time_dimension),
clean_keyed AS (
  SELECT s.*, h.customer_sk, p.product_sk, g.geography_sk, m.campaign_sk
  FROM clean s
  LEFT JOIN history h ON h.customer_id = s.customer_id AND h.is_current
  LEFT JOIN products p ON p.product_id = s.product_id
  LEFT JOIN geographies g ON g.geography_id = s.geography_id
  LEFT JOIN campaigns m ON m.campaign_id = s.campaign_id
)"""

SALES_FACT_CLEAN_SQL = f"WITH {KEYED_CTE} SELECT * FROM clean_keyed"
CUSTOMER_DIMENSION_SCD2_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"
PRODUCT_DIMENSION_CLEAN_SQL = f"WITH {PRODUCTS_CTE} SELECT * FROM products"
GEOGRAPHY_DIMENSION_KEYED_SQL = f"WITH {KEYED_CTE} SELECT * FROM geographies"
TIME_DIMENSION_KEYED_SQL = f"WITH {KEYED_CTE} SELECT * FROM calendar"
MARKETING_DIMENSION_KEYED_SQL = f"WITH {KEYED_CTE} SELECT * FROM campaigns"

# Rounding as NumPy does it: nearest double, scaled, halves to even.
CUSTOMER_TRANSACTIONS_CLEAN_SQL = f"""WITH {KEYED_CTE}
SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, SUM(quantity) AS total_quantity,
       ROUND_EVEN(SUM(sales)::DOUBLE, 2) AS total_sales, ROUND_EVEN(SUM(profit)::DOUBLE, 2) AS total_profit,
       ROUND_EVEN((SUM(discount) * 10000)::BIGINT::DOUBLE / (COUNT(*) * 10000)::DOUBLE, 4) AS avg_discount, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date,
       ROUND_EVEN((SUM(sales) * 100)::BIGINT::DOUBLE / (COUNT(DISTINCT order_id) * 100)::DOUBLE, 2)
         AS avg_order_value,
       MAX(customer_sk) AS customer_sk
FROM clean_keyed WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_CHANGE_REJECTS_SQL = """
WITH changes_once AS (SELECT DISTINCT * FROM customer_changes)
SELECT ch.change_id, ch.customer_id, ch.segment, ch.change_date, ch.recorded_at,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' ELSE 'before_signup' END AS reason
FROM changes_once ch LEFT JOIN customer_dimension c ON ch.customer_id = c.customer_id
WHERE c.customer_id IS NULL OR ch.change_date <= c.signup_date"""
