"""Phases of a revenue series: runs of months around one level, found without a given cutover."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import half_up_quotient, sum_pence

SHORTEST = 3


def best_split(values: list[int], shortest: int = SHORTEST) -> list[int]:
    """Ends of the phases that split ``values`` at the least cost.

    A phase costs the squared differences from its mean, and 2 ln(n) times the variance of all n
    values. Differences are summed exactly, so equal splits are seen as equal: fewer phases
    win, then the earlier first change, then the second, and so on.
    """
    n = len(values)
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)

    def spread(i: int, j: int) -> Fraction:
        return squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)

    price = 2 * math.log(n) * float(spread(0, n) / n)
    rest = {i: (spread(i, n), [n]) for i in range(max(1, n - shortest + 1))}
    best, least = rest[0][1], float(rest[0][0]) + price
    for phases in range(2, n // shortest + 1):
        longer = {}
        for i in range(0, n - phases * shortest + 1):
            longer[i] = min(((spread(i, j) + rest[j][0], [j, *rest[j][1]]) for j in range(i + shortest, n - (phases - 1) * shortest + 1)), key=lambda found: found[0])
        rest = longer
        cost = float(rest[0][0]) + phases * price
        if cost < least:
            best, least = rest[0][1], cost
    return best


def _split_country(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("sale_month")
    rows, start = [], 0
    for phase, end in enumerate(best_split([int(p) for p in months["pence"]]), 1):
        part = months.iloc[start:end]
        rows.append((part["country"].iloc[0], phase, part["sale_month"].iloc[0], part["sale_month"].iloc[-1], len(part), int(part["pence"].sum())))
        start = end
    return pd.DataFrame(rows, columns=["country", "phase", "first_month", "last_month", "months", "pence"])


def revenue_phases(sales: DataFrame) -> DataFrame:
    """Per country the phases of its monthly revenue: ``country, phase, first_month, last_month, months, mean_revenue``.

    Months without lines are skipped. Lines are summed before a country's months meet in one task.
    """
    monthly = sales.groupBy("country", "sale_month").agg(sum_pence(F.col("revenue")).alias("pence"))
    found = monthly.groupBy("country").applyInPandas(_split_country, "country string, phase int, first_month timestamp, last_month timestamp, months int, pence long")
    return found.withColumn("mean_revenue", half_up_quotient(F.col("pence"), F.col("months")) / 100).drop("pence")
