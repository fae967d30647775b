"""Tolerant parsing of the raw export's text and numbers.

Every parser turns a bad value into null instead of failing the job, so they are
safe under ANSI mode and push no exception into a 100-TB scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, optionally followed by a decimal fraction that is dropped.
INTEGER_CODE_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# The one timestamp layout the export uses for invoice times.
INVOICE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MAX_DOUBLE = 1.7976931348623157e308


def finite(x: Column) -> Column:
    """The value when it is a finite number, else null (NaN and infinities become null)."""
    return F.when(x.between(-_MAX_DOUBLE, _MAX_DOUBLE), x)


def integer_code(text: Column) -> Column:
    """Integer text of a code such as ``'51234.0'`` or ``'051234'`` (``'51234'``), else null."""
    digits = F.regexp_extract(text, INTEGER_CODE_PATTERN, 1)
    return F.when(text.rlike(INTEGER_CODE_PATTERN), digits.try_cast("long").cast("string"))


def invoice_time(text: Column) -> Column:
    """An invoice time in the export layout, else null."""
    return F.try_to_timestamp(text, F.lit(INVOICE_TIME_FORMAT))


def whole_number(x: Column) -> Column:
    """A finite number truncated to a long, else null."""
    return finite(x).try_cast("long")
