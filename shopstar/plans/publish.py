"""The tables behind the three dashboards, built together from one state of the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.lookups import lookup
from shopstar.plans import clustering, cohorts, dashboard, lod, rfm, risk, series
from shopstar.sources.sinks import ensure_checkpoint_dir, write_table
from shopstar.warehouse import Warehouse

MANIFEST = "dashboard string, table_name string, row_count bigint, revenue decimal(28,2)"


def dashboard_tables(rows: DataFrame, products: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Tables by dashboard and name. ``rows`` are stored clean sales with ``category`` and ``region``."""
    ensure_checkpoint_dir(rows.sparkSession)
    values = lod.customer_lifetime_value(rows).checkpoint()
    features = rfm.features_of(values, rows.agg(F.max("order_date")).first()[0])
    ages = cohorts.cohort_ages(rows).checkpoint()
    return {
        "executive": {
            "kpi_cards": dashboard.kpi_cards(rows),
            "monthly_sales": dashboard.monthly_sales(rows),
            "top_products": dashboard.top_products(rows, products),
            "category_breakdown": dashboard.category_breakdown(rows),
            "regional_sales": dashboard.regional_sales(rows),
        },
        "customer": {
            "retention_matrix": cohorts.retention_matrix(cohorts.cohort_retention(ages)),
            "customer_clusters": clustering.customer_clusters(features),
            "segment_distribution": rfm.segment_distribution(rfm.rfm_segments(rfm.rfm_scores(features))),
            "survival_curve": cohorts.survival_curve(ages),
            "clv_histogram": lod.clv_histogram(values),
        },
        "risk": {
            "monthly_sales_anomalies": series.monthly_sales_anomalies(rows),
            "discount_impact": risk.discount_impact(rows),
            "profit_leakage": risk.profit_leakage(rows),
            "loss_orders": risk.loss_orders(rows),
            "ship_mode_performance": dashboard.ship_mode_performance(rows),
        },
    }


def publish_dashboards(w: Warehouse, root: str) -> DataFrame:
    """Write every dashboard's tables under ``root`` and return their row counts and revenue totals.

    Products and widened clean sales are stored first, and all tables come from these copies, so
    they agree even if the source changes meanwhile. Every table replaces its earlier output.
    """
    products = write_table(w.products_filled, f"{root}/source/products")
    rows = lookup(w.clean_rows, products, "product_id", ["category"])
    rows = write_table(lookup(rows, w.raw["geography_dimension"], "geography_id", ["region"]), f"{root}/source/sales")
    manifest = []
    for name, tables in dashboard_tables(rows, products).items():
        for table, df in tables.items():
            stored = write_table(df, f"{root}/{name}/{table}")
            revenue = F.coalesce(F.round(F.sum("revenue"), 2), F.lit(0)) if "revenue" in stored.columns else F.lit(None)
            manifest.append((name, table, *stored.agg(F.count(F.lit(1)), revenue.cast("decimal(28,2)")).first()))
    return w.spark.createDataFrame(manifest, MANIFEST)
