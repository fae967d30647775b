"""Display formats for the rendered reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pounds_text(amount: Column) -> Column:
    """Pounds with thousands separators and two places; null shows as zero."""
    return F.concat(F.lit("£"), F.format_number(F.coalesce(amount, F.lit(0.0)), 2))


def count_text(n: Column) -> Column:
    """An integer with thousands separators; null shows as zero."""
    return F.format_number(F.coalesce(n, F.lit(0)).cast("double"), 0)


def month_label(ts: Column) -> Column:
    """Year and month as ``yyyy-MM``; ``n/a`` for null."""
    return F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("n/a"))


def iso_time(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss`` without zone or fraction."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
