"""Reference SQL of the queries, gathered from the modules that define them.

Each plan module keeps the DuckDB SQL of its queries beside the DataFrame code as
``<QUERY_NAME>_SQL`` constants.  The SQL reads the raw tables registered as views
under their own names and states what the query returns in another engine, so the
tests can compare the two.
"""

from __future__ import annotations

from shopstar import warehouse
from shopstar.plans import cohorts, dashboard, growth, loads, lod, orders, quality, rfm, risk, series, star

_MODULES = (warehouse, dashboard, cohorts, series, lod, rfm, risk, quality, star, orders, growth, loads)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables registered as views under their names."""
    out = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out
