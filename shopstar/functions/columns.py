"""Scalar ``Column`` helpers shared by the operators.

All helpers return Spark ``Column`` expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals the way NumPy and pandas do.

    The value is taken as the nearest double, scaled by ``10**places``, rounded to an
    integer with halves going to the even neighbour, then scaled back.  Spark's
    ``round`` and ``bround`` work on the decimal expansion instead and can differ by
    one unit in the last place (1.015 -> 1.02 rather than 1.01).
    """
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date, as a ``DateType`` column."""
    return F.trunc(_col(c), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(_col(c), "quarter")


def month_index(c: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; differences count calendar months."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def months_between_months(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``.

    31 January to 1 February counts as 1, unlike ``months_between`` which gives 0.
    """
    return (month_index(later) - month_index(earlier)).cast("int")


def utc_date(c: Column | str) -> Column:
    """Date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def alias_nulls(c: Column | str, label: str) -> Column:
    """Display label for a null value, e.g. a null campaign shown as organic."""
    return F.coalesce(_col(c), F.lit(label))


def map_values(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Recode values through a small fixed mapping; unmapped values get ``default``."""
    expr = None
    src = _col(c)
    for old, new in mapping.items():
        expr = (F.when(src == F.lit(old), F.lit(new)) if expr is None
                else expr.when(src == F.lit(old), F.lit(new)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def attr(c: Column | str) -> Column:
    """Aggregate giving the group's single value, or null when the values differ."""
    x = _col(c)
    return F.when(F.min(x) == F.max(x), F.min(x))
