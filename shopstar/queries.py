"""Every report and job of the library as a function of ``(spark, source_dir)``.

``source_dir`` is the folder holding the seven raw tables.  Each function opens the
tables lazily through :class:`~shopstar.warehouse.Warehouse` and returns a
DataFrame plan; only jobs that must persist something (the warehouse build,
exports, extracts, incremental loads) write before returning.  Written output goes
under :func:`~shopstar.sources.sinks.output_root`, a folder of the session's shared
checkpoint or warehouse location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.cleaning import clean_sales_rows
from shopstar.operators.dimensions import build_customer_history
from shopstar.operators.lookups import lookup
from shopstar.plans import (
    cohorts,
    dashboard,
    lod,
    publish,
    quality,
    recommend,
    refresh,
    repurchase,
    series,
    star,
)
from shopstar.sources.sinks import create_extract, ensure_checkpoint_dir, output_root, write_quality_report, write_table
from shopstar.sources.tables import FLIGHT_SCHEMA, read_table
from shopstar.warehouse import Warehouse, key_lines, summarise_customers


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _with_category(w: Warehouse, rows: DataFrame | None = None) -> DataFrame:
    return lookup(w.clean_rows if rows is None else rows, w.products_filled, "product_id", ["category"])


def _with_region(w: Warehouse, rows: DataFrame | None = None) -> DataFrame:
    return lookup(w.clean_rows if rows is None else rows, w.raw["geography_dimension"],
                  "geography_id", ["region"])


def _current_segment(w: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` with the segment of each customer's current version (null for guests and unknown ids)."""
    return lookup(rows, w.versions.filter("is_current"), "customer_id", ["segment"])


def _written(spark: SparkSession, source_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Write a warehouse table, replacing earlier output, and return it as stored."""
    return write_table(table, f"{output_root(spark, source_dir)}/{name}")


# --- warehouse tables ------------------------------------------------------------

def sales_fact_clean(spark, source_dir):
    """Deduplicated, filled and keyed sales: the clean fact."""
    return _written(spark, source_dir, "sales_fact_clean", _wh(spark, source_dir).clean_sales)


def customer_dimension_scd2(spark, source_dir):
    """Type-2 customer history with dense surrogate keys."""
    return _written(spark, source_dir, "customer_dimension_scd2", _wh(spark, source_dir).customer_history)


def product_dimension_clean(spark, source_dir):
    return _written(spark, source_dir, "product_dimension_clean", _wh(spark, source_dir).products)


def geography_dimension_keyed(spark, source_dir):
    return _written(spark, source_dir, "geography_dimension_keyed", _wh(spark, source_dir).geographies)


def time_dimension_keyed(spark, source_dir):
    return _written(spark, source_dir, "time_dimension_keyed", _wh(spark, source_dir).calendar)


def marketing_dimension_keyed(spark, source_dir):
    return _written(spark, source_dir, "marketing_dimension_keyed", _wh(spark, source_dir).campaigns)


def customer_transactions_clean(spark, source_dir):
    return _written(spark, source_dir, "customer_transactions_clean", _wh(spark, source_dir).customer_summary)


def customer_change_rejects(spark, source_dir):
    return _written(spark, source_dir, "customer_change_rejects", _wh(spark, source_dir).change_rejects)


def warehouse_build(spark, source_dir):
    """Write the seven clean tables and the quality report; return the written manifest.

    The customer summary is made from the written sales and history, so neither is built twice.
    """
    w = _wh(spark, source_dir)
    root = output_root(spark, source_dir)
    rows = []
    written = {}
    for name, df in w.tables().items():
        if name == "customer_transactions_clean":
            df = summarise_customers(written["sales_fact_clean"], written["customer_dimension_scd2"].filter("is_current"))
        back = write_table(df, f"{root}/{name}")
        written[name] = back
        rows.append((name, back.count(), len(back.columns)))
    report = quality.quality_report(
        w.raw, written["sales_fact_clean"], written["customer_dimension_scd2"], w.customers_filled,
        written["product_dimension_clean"],
        [written[n] for n in ("customer_dimension_scd2", "product_dimension_clean",
                              "geography_dimension_keyed", "time_dimension_keyed",
                              "marketing_dimension_keyed")])
    write_quality_report(report, f"{root}/data_quality_report",
                         dt.datetime.now(dt.timezone.utc))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


REFRESH_FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def warehouse_refresh(spark, source_dir):
    """Build the warehouse as of the start of 2025, then bring in all that arrived since, and report the changes."""
    w = _wh(spark, source_dir)
    root = f"{output_root(spark, source_dir)}/refreshed"
    refresh.start(w, root, REFRESH_FROM)
    refresh.refresh(w, root)
    return refresh.last_changes(spark, root)


def data_quality_report(spark, source_dir):
    """Before/after quality metrics of the build, appended with a timestamp to the report table."""
    w = _wh(spark, source_dir)
    report = quality.quality_report(
        w.raw, w.clean_sales, w.customer_history, w.customers_filled, w.products_filled,
        [w.customer_history, w.products, w.geographies, w.calendar, w.campaigns])
    saved = write_quality_report(report, f"{output_root(spark, source_dir)}/data_quality_report_runs",
                                 dt.datetime.now(dt.timezone.utc))
    return saved.select("metric", "before", "after")


def raw_table_counts(spark, source_dir):
    return quality.raw_table_counts(_wh(spark, source_dir).raw)


def duplicate_stats(spark, source_dir):
    return quality.duplicate_stats(_wh(spark, source_dir).raw["sales_fact"])


def null_profile(spark, source_dir):
    return quality.null_profile(_wh(spark, source_dir).raw)


def scd2_stats(spark, source_dir):
    w = _wh(spark, source_dir)
    return quality.scd2_stats(w.versions, w.change_rejects, w.accepted_change_ids)


def key_ranges(spark, source_dir):
    w = _wh(spark, source_dir)
    return quality.key_ranges({
        "customer_dimension_scd2": (w.customer_history, "customer_sk"),
        "product_dimension_clean": (w.products, "product_sk"),
        "geography_dimension_keyed": (w.geographies, "geography_sk"),
        "time_dimension_keyed": (w.calendar, "time_sk"),
        "marketing_dimension_keyed": (w.campaigns, "campaign_sk"),
    })


def lookup_key_uniqueness(spark, source_dir):
    w = _wh(spark, source_dir)
    return quality.lookup_key_uniqueness({
        "customer": (w.current_customers, "customer_id"),
        "product": (w.products, "product_id"),
        "geography": (w.geographies, "geography_id"),
        "campaign": (w.campaigns, "campaign_id"),
    })


def orphan_keys(spark, source_dir):
    w = _wh(spark, source_dir)
    return quality.orphan_keys(w.clean_rows, {
        "customer_id": w.raw["customer_dimension"], "product_id": w.raw["product_dimension"],
        "geography_id": w.raw["geography_dimension"], "campaign_id": w.raw["marketing_dimension"]})


# --- dashboard -----------------------------------------------------------------------

def kpi_cards(spark, source_dir):
    return dashboard.kpi_cards(_wh(spark, source_dir).clean_rows)


def kpi_cards_approx(spark, source_dir):
    return dashboard.kpi_cards_approx(_wh(spark, source_dir).clean_rows)


def monthly_sales(spark, source_dir):
    return dashboard.monthly_sales(_wh(spark, source_dir).clean_rows)


def product_drill_down(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.drill_down(lookup(w.clean_rows, w.products_filled, "product_id", ["category", "sub_category"]), ["category", "sub_category"])


def geography_drill_down(spark, source_dir):
    w = _wh(spark, source_dir)
    hierarchy = ["country", "region", "state", "city"]
    return dashboard.drill_down(lookup(w.clean_rows, w.raw["geography_dimension"], "geography_id", hierarchy), hierarchy)


def calendar_drill_down(spark, source_dir):
    return dashboard.calendar_drill_down(_wh(spark, source_dir).clean_rows)


def category_breakdown(spark, source_dir):
    return dashboard.category_breakdown(_with_category(_wh(spark, source_dir)))


def regional_sales(spark, source_dir):
    return dashboard.regional_sales(_with_region(_wh(spark, source_dir)))


def top_products(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.top_products(w.clean_rows, w.products_filled)


def top_products_by_region(spark, source_dir):
    return dashboard.top_products_by_region(_with_region(_wh(spark, source_dir)))


def campaign_revenue(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.campaign_revenue(w.clean_rows, w.raw["marketing_dimension"])


def campaign_lift(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.campaign_lift(_with_region(w), w.raw["marketing_dimension"])


def ship_mode_performance(spark, source_dir):
    return dashboard.ship_mode_performance(_wh(spark, source_dir).clean_rows)


def revenue_growth(spark, source_dir):
    return dashboard.revenue_growth(_wh(spark, source_dir).clean_rows)


def monthly_sales_signups_blend(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.monthly_sales_signups_blend(w.clean_rows, w.raw["customer_dimension"])


def segment_revenue_by_year(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.segment_revenue(_current_segment(w, w.clean_rows))


def segment_revenue_as_of(spark, source_dir):
    w = _wh(spark, source_dir)
    return dashboard.segment_revenue(star.lookup_as_of(w.clean_rows, w.versions, ["segment"]))


def dashboard_build(spark, source_dir):
    """Write the tables of all three dashboards and return a manifest with control totals."""
    return publish.publish_dashboards(_wh(spark, source_dir), f"{output_root(spark, source_dir)}/dashboards")


# --- star views --------------------------------------------------------------------

def sales_as_of_customer_keys(spark, source_dir):
    w = _wh(spark, source_dir)
    return star.key_as_of(key_lines(w.clean_rows, w.products, w.geographies, w.campaigns), w.customer_history)


def star_sales(spark, source_dir):
    w = _wh(spark, source_dir)
    return star.star_sales(w.clean_rows, w.current_customers, w.products, w.geographies, w.campaigns, w.calendar)


def segment_migration(spark, source_dir):
    return star.segment_migration(_wh(spark, source_dir).versions)


EXTRACT_TAKEN_AT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


SCD2_FIRST_LOAD_BEFORE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


# --- cohorts -------------------------------------------------------------------------

def customer_acquisition_month(spark, source_dir):
    w = _wh(spark, source_dir)
    return cohorts.acquisition(w.clean_rows, w.raw["customer_dimension"])


def cohort_size(spark, source_dir):
    w = _wh(spark, source_dir)
    return cohorts.cohort_sizes(cohorts.acquisition(w.clean_rows, w.raw["customer_dimension"]))


def cohort_retention(spark, source_dir):
    return cohorts.cohort_retention(cohorts.cohort_ages(_wh(spark, source_dir).clean_rows))


def cohort_revenue_retention(spark, source_dir):
    return cohorts.cohort_revenue_retention(cohorts.cohort_ages(_wh(spark, source_dir).clean_rows))


def retention_matrix(spark, source_dir):
    return cohorts.retention_matrix(cohort_retention(spark, source_dir))


def survival_curve(spark, source_dir):
    return cohorts.survival_curve(cohorts.cohort_ages(_wh(spark, source_dir).clean_rows))


def average_retention(spark, source_dir):
    return cohorts.average_retention(cohort_retention(spark, source_dir))


def quarterly_cohort_retention(spark, source_dir):
    return cohorts.quarterly_cohort_retention(cohort_retention(spark, source_dir))


# --- forecasts and series --------------------------------------------------------------


def monthly_sales_anomalies(spark, source_dir):
    return series.monthly_sales_anomalies(_wh(spark, source_dir).clean_rows)


def regional_monthly_anomalies(spark, source_dir):
    return series.regional_monthly_anomalies(_with_region(_wh(spark, source_dir)))


def campaign_anomaly_overlap(spark, source_dir):
    return series.campaign_anomaly_overlap(_wh(spark, source_dir).clean_rows)


def anomaly_campaign_match(spark, source_dir):
    w = _wh(spark, source_dir)
    flights = read_table(spark, source_dir, "campaign_flight", schema=FLIGHT_SCHEMA)
    return series.anomaly_campaign_match(_with_region(w), w.raw["marketing_dimension"], flights)


def anomaly_drivers(spark, source_dir):
    return series.anomaly_drivers(_wh(spark, source_dir).clean_rows)


def monthly_confidence_interval(spark, source_dir):
    return series.monthly_confidence_interval(_with_category(_wh(spark, source_dir)))


def monthly_rolling_stats(spark, source_dir):
    return series.monthly_rolling_stats(_with_category(_wh(spark, source_dir)))


def category_trend_lines(spark, source_dir):
    return series.category_trend_lines(_with_category(_wh(spark, source_dir)))


def category_reference_lines(spark, source_dir):
    return series.category_reference_lines(_with_category(_wh(spark, source_dir)))


# --- customers: value, RFM, clusters ------------------------------------------------------

def customer_lifetime_value(spark, source_dir):
    return lod.customer_lifetime_value(_wh(spark, source_dir).clean_rows)


def clv_histogram(spark, source_dir):
    return lod.clv_histogram(lod.customer_lifetime_value(_wh(spark, source_dir).clean_rows))


def clv_quantiles_approx(spark, source_dir):
    return lod.clv_quantiles_approx(lod.customer_lifetime_value(_wh(spark, source_dir).clean_rows))


def region_customer_value(spark, source_dir):
    return lod.region_customer_value(_with_region(_wh(spark, source_dir)))


def repurchase_prediction(spark, source_dir):
    """Learn from the first half of 2025 who orders again, and score all customers for the second half."""
    w = _wh(spark, source_dir)
    path = f"{output_root(spark, source_dir)}/models/repurchase"
    repurchase.fit(w.clean_rows, dt.date(2025, 1, 1)).write().overwrite().save(path)
    return repurchase.predictions(w.clean_rows, dt.date(2025, 7, 1), path)


RECOMMEND_AS_OF = dt.date(2025, 7, 1)


def product_recommendations(spark, source_dir):
    """Learn from all purchases before July 2025 and recommend each customer five new products."""
    ensure_checkpoint_dir(spark)
    earlier = _wh(spark, source_dir).clean_rows.filter(F.col("order_date") < F.lit(RECOMMEND_AS_OF))
    bought = recommend.purchases(earlier).checkpoint()
    path = f"{output_root(spark, source_dir)}/models/recommendations"
    recommend.fit(bought, path)
    return recommend.recommendations(bought, path)


# --- orders --------------------------------------------------------------------------------


# --- level of detail --------------------------------------------------------------------

def lod_fixed_filtered_view(spark, source_dir):
    return lod.lod_fixed_filtered_view(_with_category(_wh(spark, source_dir)))


def lod_include_region(spark, source_dir):
    w = _wh(spark, source_dir)
    return lod.lod_include_region(_with_region(w, _with_category(w)))


def lod_exclude_category(spark, source_dir):
    w = _wh(spark, source_dir)
    return lod.lod_exclude_category(_with_region(w, _with_category(w)))


def category_year_view(spark, source_dir):
    w = _wh(spark, source_dir)
    return lod.category_year_view(_current_segment(w, _with_category(w)))


def region_category_view(spark, source_dir):
    w = _wh(spark, source_dir)
    rows = lookup(_with_category(w), w.raw["geography_dimension"], "geography_id", ["region", "state"])
    return lod.region_category_view(rows)


# --- profit risk ---------------------------------------------------------------------------
