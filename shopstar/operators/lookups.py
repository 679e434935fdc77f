"""Fact-to-dimension lookups.

Spark chooses the join by the size of the dimension in bytes: small ones go to every
task, and larger ones are shuffled, where adaptive execution splits skewed fact keys
(one wholesale account holds a tenth of the sales rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, on: str, columns: list[str],
           dim_on: str | None = None) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``fact`` by ``fact.on == dim.dim_on``.

    ``dim`` must be unique on its join column, so no fact row is added or dropped.
    Null or unmatched fact keys get null attributes.
    """
    dim_on = dim_on or on
    side = dim.select(F.col(dim_on).alias("_lk"), *columns)
    return fact.join(side, fact[on] == side["_lk"], "left").drop("_lk")
