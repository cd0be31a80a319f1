"""Exact arithmetic helpers.

Money and hours arrive as doubles. Summing doubles depends on partition
order, which can flip a tier at its edge, so sums run in decimals: money at
6 places, hours at 12 places rounded back to 6 after the sum. Ratios shown
to the user are rounded half away from zero on exact whole numbers, and tier
tests cross-multiply instead of dividing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 6)
HOURS = T.DecimalType(26, 12)
_WIDE = T.DecimalType(38, 6)
_WHOLE = T.DecimalType(32, 0)


def dec(value) -> Column:
    """Decimal literal, so comparisons and products stay in decimal arithmetic."""
    return F.lit(Decimal(str(value)))


def money(c: Column) -> Column:
    return c.cast(MONEY)


def hours(c: Column) -> Column:
    return c.cast(HOURS)


def sum_money(c: Column) -> Column:
    """Exact sum of a double money column; NULL when every input is NULL."""
    return F.sum(money(c))


def sum_hours(c: Column) -> Column:
    """Exact sum of a double hours column, rounded to 6 places."""
    return F.round(F.sum(hours(c)), 6)


def times_count(h: Column, n: Column) -> Column:
    """Exact ``h × n`` for an hours sum and a row count, keeping 12 decimal places.

    Without narrowing, a 36-digit sum times a 20-digit count overflows
    Spark's 38-digit limit and the product silently loses scale.
    """
    return h.cast(T.DecimalType(26, 12)) * n.cast(T.DecimalType(10, 0))


def exceeds_share(part: Column, whole: Column, share, strict: bool = False) -> Column:
    """``part / whole >= share`` (``>`` when strict), tested without division or rounding.

    ``share`` is a number (used as the exact fraction ``n / d``) or a column
    (taken at 12 decimal places). A zero or NULL ``whole`` gives false;
    a negative ``whole`` flips the comparison.
    """
    if isinstance(share, Column):
        n = (share.cast(T.DecimalType(38, 12)) * F.lit(10 ** 12)).cast(T.DecimalType(26, 0))
        d = F.lit(10 ** 12).cast(T.DecimalType(13, 0))
    else:
        num, den = Decimal(str(share)).as_integer_ratio()
        n = F.lit(num).cast(T.DecimalType(20, 0))
        d = F.lit(den).cast(T.DecimalType(20, 0))
    lhs, rhs = part * d, whole * n

    def cmp(a, b):
        return a > b if strict else a >= b
    return F.coalesce(F.when(whole > 0, cmp(lhs, rhs)).when(whole < 0, cmp(rhs, lhs)), F.lit(False))


def as_double(c: Column) -> Column:
    return c.cast(T.DoubleType())


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for whole decimals ``a >= 0`` and ``b > 0``.

    Decimal division rounds its quotient, which can lift it onto the next
    whole number; one exact multiplication detects and undoes that.
    """
    q = F.floor(a / b)
    return F.when(q * b > a, q - F.lit(1)).otherwise(q)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` as a double.

    NULL when ``den`` is 0 or either side is NULL. Inputs are taken at 6
    decimal places and scaled to whole numbers, so the result is exact.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    a = (F.abs(n) * F.lit(10 ** 6)).cast(_WHOLE)
    b = (F.abs(d) * F.lit(10 ** 6)).cast(_WHOLE)
    q = _floor_div(a * F.lit(2 * 10 ** places) + b, b * F.lit(2))
    sign = F.when((n < 0) & (d > 0) | (n > 0) & (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (q * sign).cast(T.DecimalType(38, 0)) / F.lit(Decimal(10 ** places))
    return F.when(d == 0, F.lit(None).cast(T.DoubleType())).otherwise(value.cast(T.DoubleType()))


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half away from zero to ``places``.

    Spark rounds a double on its shortest decimal text (1.005 → 1.01), which
    is the value a reader sees, not its binary neighbour.
    """
    return F.round(c.cast(T.DoubleType()), places)


def plain_number(c: Column) -> Column:
    """Number as plain decimal text: no exponent, trailing zeros or trailing point.

    ``40000.0`` → ``40000``, ``12.5`` → ``12.5``, ``1.2E7`` → ``12000000``.
    The digits are those of the shortest text form of the double.
    """
    d = c.cast(T.StringType()).try_cast(T.DecimalType(38, 18)).cast(T.StringType())
    return F.regexp_replace(F.regexp_replace(d, r"0+$", ""), r"\.$", "")
