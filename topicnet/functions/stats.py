"""Scalar statistics as Column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square(yy: Column, ya: Column, yb: Column, total: Column) -> Column:
    """Pearson chi-squared statistic of a 2x2 table, with the Yates term.

    ``yy`` records hold both topics, ``ya`` and ``yb`` hold each one, and
    ``total`` is the number of records. All arithmetic is in double precision
    so large counts cannot overflow; the Yates bracket is not clamped at zero.
    The result is null when a marginal is zero or equal to the total.
    """
    yy, ya, yb, t = (c.cast("double") for c in (yy, ya, yb, total))
    yn = ya - yy
    ny = yb - yy
    na = t - ya
    nb = t - yb
    nn = t - yy - yn - ny
    numerator = t * F.pow(F.abs(yy * nn - yn * ny) - t / F.lit(2.0), 2)
    return F.try_divide(numerator, ya * na * yb * nb)


def half_up_ratio(num: Column, den: Column, decimals: int = 3) -> Column:
    """``round(num / den, decimals)`` with halves rounded up, in exact integers.

    Both arguments are non-negative integers with ``den > 0``. Working in
    integers keeps values such as 0.0005 from rounding the wrong way through
    binary floating point.
    """
    scale = 10 ** decimals
    n = num.cast("long")
    d = den.cast("long")
    units = F.floor((n * F.lit(2 * scale) + d) / (d * F.lit(2)))
    return units.cast("double") / F.lit(float(scale))
