"""shopstar: an e-commerce star-schema warehouse and analytics library on Apache Spark.

The library turns raw sales tables into a clean star schema (deduplication, missing
value fills, type-2 customer history, dense surrogate keys, quality metrics) and
answers business questions on it: KPIs, drill-downs, level-of-detail aggregates,
cohorts, RFM segmentation, k-means clustering, smoothing forecasts, anomaly
detection and profit-risk tables.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's DataFrame API, so Catalyst plans the work and it runs
the same on a laptop and on a cluster.
"""

__version__ = "0.1.0"
