"""Money arithmetic that stays exact.

Line revenue is computed in decimal and rounded half-up; sums run over whole pence
as longs (cheap, exact, map-side combinable) and are turned back into pounds once.
Means, medians and deviations of money are taken over pence and rounded half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any price or quantity in the export, with room for the product.
_DEC = "decimal(24,12)"


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, computed in decimal and rounded half-up to pence.

    Where a factor is too large for the decimal type, the product is taken in doubles, so
    a finite amount never becomes null.
    """
    exact = quantity.try_cast(_DEC) * unit_price.try_cast(_DEC)
    rough = quantity * unit_price
    return F.coalesce(F.round(exact, 2).cast("double"), F.when(F.abs(rough) < float("inf"), rough))


def to_pence(amount: Column) -> Column:
    """A money amount with at most two decimals as a whole number of pence.

    An amount beyond the range of a long fails the query rather than dropping out of sums.
    """
    return F.round(amount.cast("decimal(20,2)") * 100).cast("long")


def sum_pence(amount: Column) -> Column:
    """Aggregate: exact sum of money amounts, in pence (null over no rows)."""
    return F.sum(to_pence(amount))


def pounds(pence: Column) -> Column:
    """Pence (long or decimal) back to pounds as a double, correctly rounded."""
    return (pence.cast("decimal(38,0)") / F.lit(100)).cast("double")


def exact_money_sum(amount: Column) -> Column:
    """Aggregate: sum of money amounts in pounds, exact to the penny."""
    return pounds(sum_pence(amount))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half-up on the decimal value rather than the binary double."""
    return F.round(value.try_cast("decimal(38,12)"), places).cast("double")


def half_up_quotient(total: Column, n: Column, places: int = 0) -> Column:
    """``total / n`` rounded half-up (away from zero) to ``places`` decimals, as a double.

    ``total`` and ``n`` are integers (``n`` positive); the rounding is done in exact
    integer arithmetic, so no intermediate rounding can tip a value over a half.
    Null when ``n`` is 0 or ``total`` is null.
    """
    scale = 10**places
    num = F.abs(total).cast("decimal(38,0)") * F.lit(2 * scale) + n.cast("decimal(38,0)")
    den = F.when(n > 0, n.cast("decimal(38,0)") * F.lit(2))
    whole = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    return (F.signum(total) * whole / F.lit(scale)).cast("double")


def mean_half_up(pence: Column) -> Column:
    """Aggregate: mean of pence values, in pounds rounded half-up to the penny."""
    return half_up_quotient(F.sum(pence), F.count(pence)) / F.lit(100.0)


def median_half_up(pence: Column, places: int = 2) -> Column:
    """Aggregate: exact median of pence values (mean of the middle two), in pounds."""
    mid = F.percentile(pence, F.lit(0.5))
    return F.round(mid.cast("decimal(38,1)") / 100, places).cast("double")


def stddev_half_up(pence: Column, places: int = 2) -> Column:
    """Aggregate: sample standard deviation of pence values, in pounds (null for one value)."""
    return round_half_up(F.stddev_samp(pence.cast("double")) / 100, places)


def share_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole * 100`` in decimal, rounded half-up; null when ``whole`` is 0.

    Both sides are amounts with at most two decimals (pence, pounds or counts); as
    decimal(20,2) their quotient keeps 14 decimals before the one final rounding.
    """
    ratio = F.try_divide(part.cast("decimal(20,2)") * 100, whole.cast("decimal(20,2)"))
    return F.round(ratio, places).cast("double")
