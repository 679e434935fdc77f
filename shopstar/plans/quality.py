"""Data-quality checks of the raw inputs and of the built warehouse.

Each check is a handful of aggregates: null counts of every column come from one
scan per table, duplicate counts from two stacked aggregates (exact copies, then
copies ignoring the load time), and key checks from aggregates over the built
dimensions.  Nothing is collected but the final small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.cleaning import CUSTOMER_FILLS, PRODUCT_FILLS, SALES_FILLS, dedup_sales, sales_by_order
from shopstar.sources.tables import RAW_SCHEMAS, RAW_TABLES
from shopstar.warehouse import CLEAN_SALES_CTE, KEYED_CTE

# Columns the warehouse fills, by raw table.
FILLED_COLUMNS = {"sales_fact": set(SALES_FILLS), "customer_dimension": set(CUSTOMER_FILLS),
                  "product_dimension": set(PRODUCT_FILLS)}


def raw_table_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and stored columns of every raw table."""
    parts = [raw[name].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(raw[name].columns)).cast("int").alias("column_count"))
             for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_stats(sales: DataFrame) -> DataFrame:
    """Rows before and after the duplicate rule, surplus copies, exact and re-sent copies."""
    keys = [c for c in sales.columns if c != "loaded_at"]
    exact = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_n"))
    records = exact.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_loads"))
    return (records.agg(F.sum("_rows").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"),
                        F.sum((F.col("_rows") > 1).cast("long")).alias("groups"),
                        F.sum("_loads").alias("_distinct"))
            .select(F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
                    F.col("rows_after").cast("long"),
                    (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).cast("long").alias("removed"),
                    F.coalesce("groups", F.lit(0)).cast("long").alias("groups"),
                    (F.coalesce("rows_before", F.lit(0)) - F.coalesce("_distinct", F.lit(0)))
                    .cast("long").alias("exact_copies"),
                    (F.coalesce("_distinct", F.lit(0)) - F.col("rows_after")).cast("long").alias("resent_copies")))


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls and nulls left after the warehouse fills."""
    filled = FILLED_COLUMNS.get(table, set())
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                 F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("nulls"),
                 F.lit(c in filled).alias("filled"))
        for i, c in enumerate(df.columns)]))
    return (counts.select(F.col("_rows").cast("long").alias("rows"), stacked.alias("c"))
            .select(F.lit(table).alias("table_name"), F.col("c.column_name").alias("column_name"),
                    F.col("c.pos").alias("_pos"), "rows", F.col("c.nulls").alias("nulls"),
                    F.when(F.col("c.filled"), F.lit(0).cast("long")).otherwise(F.col("c.nulls"))
                    .alias("nulls_after_fill")))


def null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column of every raw table; sales are counted after the duplicate rule."""
    out = None
    for name in RAW_TABLES:
        df = dedup_sales(raw[name]) if name == "sales_fact" else raw[name]
        part = _null_counts(df, name)
        out = part if out is None else out.unionByName(part)
    return out.drop("_pos")


def scd2_stats(history: DataFrame, rejects: DataFrame, accepted_ids: DataFrame) -> DataFrame:
    """Customers, changed customers, row counts, top version, rejected and ignored changes."""
    h = history.agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct(F.when(F.col("version") > 1, F.col("customer_id"))).alias("changed_customers"),
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(F.col("is_current").cast("long")).alias("current_rows"),
        F.sum((~F.col("is_current")).cast("long")).alias("historical_rows"),
        F.max("version").alias("max_version"),
        F.sum((F.col("version") > 1).cast("long")).alias("_new_versions"))
    rejected = rejects.select("change_id").distinct().count()
    accepted = accepted_ids.select("change_id").distinct().count()
    return h.select(F.col("customers").cast("long"), F.col("changed_customers").cast("long"),
                    F.col("total_rows").cast("long"),
                    F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
                    F.coalesce("historical_rows", F.lit(0)).cast("long").alias("historical_rows"),
                    F.col("max_version").cast("int"), F.lit(rejected).cast("long").alias("rejected_changes"),
                    (F.lit(accepted) - F.coalesce("_new_versions", F.lit(0))).cast("long")
                    .alias("ignored_changes"))


def key_ranges(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """min, max, rows and distinct keys of every keyed dimension ``{table: (df, key)}``."""
    out = None
    for table, (df, key) in keyed.items():
        part = df.agg(F.min(key).cast("long").alias("min_key"), F.max(key).cast("long").alias("max_key"),
                      F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys")).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "min_key", "max_key",
            F.col("rows").cast("long"), F.col("distinct_keys").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def lookup_key_uniqueness(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Business ids carried by more than one row of their lookup ``{name: (df, id_column)}``."""
    out = None
    for name, (df, col) in lookups.items():
        part = (df.groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("matches"))
                .filter(F.col("matches") > 1)
                .select(F.lit(name).alias("lookup"), "key_value", F.col("matches").cast("long")))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact key values absent from their dimension, with rows and revenue affected.

    One pass over the sales reduces all key columns to a row per value (map-side
    combined), so the anti-join runs over distinct values, not sales rows.
    """
    pairs = [F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value")) for c in dims]
    per = (sales.select("sales", F.inline(F.array(*pairs))).filter(F.col("key_value").isNotNull())
           .groupBy("key_column", "key_value")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("sales").cast("decimal(28,2)").alias("revenue")))
    known = reduce(DataFrame.union, [dim.select(F.lit(c).alias("key_column"), F.col(c).alias("key_value"))
                                     for c, dim in dims.items()])
    return per.join(known, ["key_column", "key_value"], "left_anti")


def quality_report(raw: dict[str, DataFrame], clean_sales: DataFrame, history: DataFrame,
                   customers_filled: DataFrame, products_filled: DataFrame,
                   keyed_dimensions: list[DataFrame]) -> DataFrame:
    """Before and after figures of the warehouse build, all measured on the data."""
    sales = raw["sales_fact"]
    keys = [c for c in sales.columns if c != "loaded_at"]
    figures = {"sales_rows": F.sum("_n"), "duplicate_rows": F.sum(F.col("_n") - 1)}

    def measured(rows: DataFrame, nulls_of) -> DataFrame:
        """One row per metric of a sales table, all from one pass over its distinct records."""
        records = sales_by_order(rows.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        wanted = figures | {f"null_{c}": F.sum(F.when(F.col(c).isNull(), nulls_of)) for c in ("discount", "ship_mode")}
        totals = records.agg(*(F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in wanted.items()))
        return totals.select(F.inline(F.array(*(F.struct(F.lit(k).alias("metric"), F.col(k).alias("v")) for k in wanted))))

    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("v"))

    def nulls(df: DataFrame, c: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(F.col(c).isNull().cast("long")), F.lit(0)).cast("long").alias("v"))

    def has_key(df: DataFrame) -> bool:
        return any(c.endswith("_sk") for c in df.columns)

    raw_dims = [raw[n] for n in RAW_TABLES if n not in ("sales_fact", "customer_changes")]
    keyed_before = sum(has_key(d) for d in raw_dims)
    keyed_after = sum(has_key(d) for d in keyed_dimensions)
    cust = raw["customer_dimension"]
    prod = raw["product_dimension"]
    pairs = [
        ("null_segment", nulls(cust, "segment"), nulls(customers_filled, "segment")),
        ("null_email", nulls(cust, "email"), nulls(customers_filled, "email")),
        ("null_sub_category", nulls(prod, "sub_category"), nulls(products_filled, "sub_category")),
        ("customer_rows", count(cust), count(history)),
    ]
    none = F.lit(None).cast("long")
    parts = [measured(sales, F.lit(1)).select("metric", F.col("v").alias("before"), none.alias("after")),  # nulls once per record
             measured(clean_sales, F.col("_n")).select("metric", none.alias("before"), F.col("v").alias("after"))]
    for metric, before, after in pairs:
        parts.append(before.select(F.lit(metric).alias("metric"), F.col("v").alias("before"),
                                   F.lit(None).cast("long").alias("after")))
        parts.append(after.select(F.lit(metric).alias("metric"), F.lit(None).cast("long").alias("before"),
                                  F.col("v").alias("after")))
    keys_row = sales.sparkSession.createDataFrame(
        [("surrogate_keys", keyed_before, keyed_after)], "metric string, before bigint, after bigint")
    out = keys_row
    for p in parts:
        out = out.unionByName(p)
    order = {m: i for i, m in enumerate(["sales_rows", "duplicate_rows", "null_discount", "null_ship_mode", *(m for m, _, _ in pairs)])}
    return (out.groupBy("metric").agg(F.max("before").alias("before"), F.max("after").alias("after"))
            .withColumn("_o", F.coalesce(F.create_map(*[x for m, i in order.items()
                                                         for x in (F.lit(m), F.lit(i))])[F.col("metric")],
                                         F.lit(len(order))))
            .orderBy("_o").drop("_o"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the plans above.

RAW_TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, {len(RAW_SCHEMAS[t])}::INT AS column_count FROM {t}"
    for t in RAW_TABLES)

_SALES_COLUMNS = ", ".join(RAW_SCHEMAS["sales_fact"].fieldNames())
_SALES_KEYS = ", ".join(c for c in RAW_SCHEMAS["sales_fact"].fieldNames() if c != "loaded_at")

DUPLICATE_STATS_SQL = f"""
WITH records AS (SELECT {_SALES_KEYS}, COUNT(*) AS n, COUNT(DISTINCT loaded_at) AS loads
                 FROM sales_fact GROUP BY ALL)
SELECT SUM(n)::BIGINT AS rows_before, COUNT(*) AS rows_after, (SUM(n) - COUNT(*))::BIGINT AS removed,
       COUNT(*) FILTER (WHERE n > 1) AS groups, (SUM(n) - SUM(loads))::BIGINT AS exact_copies,
       (SUM(loads) - COUNT(*))::BIGINT AS resent_copies
FROM records"""

_NULL_PARTS = []
for _t in RAW_TABLES:
    _src = f"(SELECT {_SALES_KEYS}, MIN(loaded_at) AS loaded_at FROM sales_fact GROUP BY ALL)" \
        if _t == "sales_fact" else _t
    for _c in RAW_SCHEMAS[_t].fieldNames():
        _after = "0" if _c in FILLED_COLUMNS.get(_t, set()) else f"COUNT(*) - COUNT({_c})"
        _NULL_PARTS.append(
            f"SELECT '{_t}' AS table_name, '{_c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({_c}) AS nulls, "
            f"{_after} AS nulls_after_fill FROM {_src}")
NULL_PROFILE_SQL = "\nUNION ALL\n".join(_NULL_PARTS)

ORPHAN_KEYS_SQL = f"""WITH {CLEAN_SALES_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS key_column, c.{col} AS key_value, COUNT(*) AS rows, SUM(sales) AS revenue
FROM clean c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {col} FROM {dim}) GROUP BY c.{col}"""
    for col, dim in [("customer_id", "customer_dimension"), ("product_id", "product_dimension"),
                     ("geography_id", "geography_dimension"), ("campaign_id", "marketing_dimension")])

SCD2_STATS_SQL = f"""WITH {KEYED_CTE},
rejected AS (SELECT DISTINCT ch.change_id FROM changes_once ch LEFT JOIN customer_dimension c USING (customer_id)
             WHERE c.customer_id IS NULL OR ch.change_date <= c.signup_date),
accepted_ids AS (SELECT DISTINCT ch.change_id FROM changes_once ch JOIN customer_dimension c USING (customer_id)
                 WHERE ch.change_date > c.signup_date)
SELECT COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT customer_id) FILTER (WHERE version > 1)
         AS changed_customers,
       COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE is_current) AS current_rows,
       COUNT(*) FILTER (WHERE NOT is_current) AS historical_rows, MAX(version)::INT AS max_version,
       (SELECT COUNT(*) FROM rejected) AS rejected_changes,
       (SELECT COUNT(*) FROM accepted_ids) - COUNT(*) FILTER (WHERE version > 1) AS ignored_changes
FROM history"""

KEY_RANGES_SQL = f"""WITH {KEYED_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, MIN({k}) AS min_key, MAX({k}) AS max_key, COUNT(*) AS rows, "
    f"COUNT(DISTINCT {k}) AS distinct_keys FROM {cte}"
    for t, k, cte in [("customer_dimension_scd2", "customer_sk", "history"),
                      ("product_dimension_clean", "product_sk", "products"),
                      ("geography_dimension_keyed", "geography_sk", "geographies"),
                      ("time_dimension_keyed", "time_sk", "calendar"),
                      ("marketing_dimension_keyed", "campaign_sk", "campaigns")])

LOOKUP_KEY_UNIQUENESS_SQL = f"""WITH {KEYED_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS lookup, {col} AS key_value, COUNT(*) AS matches FROM {cte} GROUP BY {col} HAVING COUNT(*) > 1"
    for name, col, cte in [("customer", "customer_id", "(SELECT * FROM history WHERE is_current)"),
                           ("product", "product_id", "products"), ("geography", "geography_id", "geographies"),
                           ("campaign", "campaign_id", "campaigns")])
