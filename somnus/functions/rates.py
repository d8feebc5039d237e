"""Exact rounding of ratios and money.

Rates are rounded half-up in integer arithmetic so that the result does not
depend on floating-point division: for n/d at k decimals the answer is
floor((2*10^k*n + d) / (2*d)) / 10^k.  Money is summed as DECIMAL(.., 2) so
totals are exact to the cent and independent of partition order.
"""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(n, d, digits: int = 4) -> Column:
    """n / d rounded half-up to ``digits`` decimals; null when d is 0 or null.

    n and d are non-negative whole numbers (counts, or cents).
    """
    n, d = _col(n).cast("long"), _col(d).cast("long")
    scale = 10 ** digits
    a = n * F.lit(2 * scale) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b)
    return F.when(d > 0, q / F.lit(float(scale)))


def round_half_up(x, digits: int = 4) -> Column:
    """Half-up rounding of a double (Spark rounds the decimal form HALF_UP)."""
    return F.round(_col(x), digits)


def to_cents(x) -> Column:
    """A decimal(.., 2) money value as a whole number of cents."""
    return (_col(x) * F.lit(100)).cast("long")


def money(x) -> Column:
    """A double amount counted as its value rounded to the cent."""
    return _col(x).cast("decimal(18,2)")


def money_sum(x) -> Column:
    """Exact sum of amounts rounded to the cent (a DECIMAL result)."""
    return F.sum(money(x))
