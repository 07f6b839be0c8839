"""Helpers for summing, rounding and comparing monetary amounts.

Amounts are doubles because decimals are slow. A naive sum of doubles depends on row order and can drift by whole
cents on large tables, so sums are computed in cents, which doubles represent exactly. The remaining floating-point
error comes from fractional cents and is removed wherever a result depends on a threshold: 1.005 must always round up.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_PRECISION_DECIMALS = 6
_RELATIVE_TOLERANCE = 1e-12


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts in a group or window, returning null if there are none.

    Whole cents sum exactly, in any order, up to about 90 trillion. Fractional cents are summed separately and added.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = F.rint(amount * 100)
    cents_sum = F.sum(cents)
    residual_sum = F.sum(F.nanvl(amount - cents / 100, F.lit(0.0)))
    return (
        cents_sum / 100 + residual_sum
        if over is None
        else cents_sum.over(over) / 100 + residual_sum.over(over)
    )


def total_sql(amount: str) -> str:
    """Return the SQL expression equivalent to :func:`total`, for use in views."""
    return f"sum(rint({amount} * 100)) / 100 + sum(nanvl({amount} - rint({amount} * 100) / 100, 0))"


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(amount, F.lit(0))


def round_money(amount: Column) -> Column:
    """Round the amount to two decimal places, with ties rounded away from zero."""
    return F.round(F.round(amount, _PRECISION_DECIMALS), 2)


def to_cents(amount: Column) -> Column:
    """Convert the amount to integer cents, with ties rounded away from zero. Return null on overflow."""
    return F.round(F.round(amount * 100, _PRECISION_DECIMALS - 2)).try_cast("bigint")


def divide_if_positive(amount: Column, denominator: Column) -> Column:
    """Return ``amount / denominator`` if the denominator is positive, otherwise null."""
    return F.when(F.round(denominator, _PRECISION_DECIMALS) > 0, amount / denominator)


def exceeds(amount: Column, limit: Column) -> Column:
    """Return whether the amount exceeds the limit by more than the floating-point tolerance."""
    return amount - limit > _RELATIVE_TOLERANCE * F.abs(limit)
