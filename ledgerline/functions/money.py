"""Money arithmetic in whole cents, so totals and rounded means are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Amounts from here on have no cents as doubles and may not fit a decimal.
LARGE = 1e15


def large_amount(amount: Column) -> Column:
    """The price itself if it is too large to be counted in cents; else NULL."""
    return F.when(F.abs(amount) >= LARGE, amount.cast("double"))


def to_cents(amount: Column) -> Column:
    """A price rounded half up to the cent, as a whole number of cents; 0 from ``LARGE`` on."""
    amount = F.when(F.abs(amount) >= LARGE, F.lit(0.0)).otherwise(amount)
    return F.round(amount.cast("decimal(38,6)") * 100, 0).cast("decimal(38,0)")


def cents_to_amount(cents: Column) -> Column:
    return (cents.cast("decimal(38,0)") / 100).cast("double")


def mean_cents_half_up(cents_sum: Column, count: Column) -> Column:
    """``floor((2c + n) / (2n)) / 100``: the mean rounded half up to the cent; NULL when n is 0."""
    c = cents_sum.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    mean = F.floor((c * 2 + n) / (n * 2))
    return F.when(count > 0, (mean.cast("decimal(38,0)") / 100).cast("double"))
