"""Exact decimal ratios rounded half away from zero.

Rates such as deaths x 100 / cases must round exactly: a quotient computed in
floating point, or in Spark decimals whose scale is cut to 6 digits, can land
on the wrong side of a .5 boundary.  These helpers lift both operands to whole
numbers (the measures carry at most one decimal place) and round with integer
arithmetic, which is exact for any operand size that fits decimal(38, 0).
Everything stays a built-in expression, so it runs inside whole-stage codegen;
operands that fit 64-bit integers avoid decimal arithmetic altogether.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE_1 = T.DecimalType(38, 1)
_WHOLE = T.DecimalType(38, 0)


def _as_whole_tenths(c: Column) -> Column:
    # Shift one decimal place left so that a value with at most one decimal
    # becomes a whole number.
    return (c.cast(_WIDE_1) * F.lit(10)).cast(_WHOLE)


# Operands below this magnitude (in tenths) convert to double and back exactly.
_EXACT_IN_DOUBLE = float(2 ** 52)


def _long_path(num: Column, den: Column, multiplier: int) -> tuple[Column, Column]:
    """Rounded quotient in 64-bit integers, and the condition under which it is exact."""
    nd, dd = num.cast("double"), den.cast("double")
    n = F.rint(nd * F.lit(10.0)).cast("long")
    d = F.rint(dd * F.lit(10.0)).cast("long")
    # The scaled numerator stays below 2**52, so the rounded quotient converts
    # to double exactly and the final division by 10**places rounds once.
    fits = ((F.abs(nd) * F.lit(10.0 * multiplier) < F.lit(_EXACT_IN_DOUBLE))
            & (F.abs(dd) * F.lit(10.0) < F.lit(_EXACT_IN_DOUBLE)))
    a = F.abs(n) * F.lit(multiplier)
    b = F.abs(d)
    whole = F.call_function("div", a + b, b * F.lit(2))
    return whole.cast("double") * F.signum(n) * F.signum(d), fits


def _bound_decimal_path(num: Column, den: Column, multiplier: int, places: int) -> Column:
    # The operands are bound once, as a lambda's argument.  Written out at every use they make a method too long for
    # the JVM to compile, which slows down the rows on the other path as well.
    operands = F.array(F.struct(_as_whole_tenths(num).alias("n"), _as_whole_tenths(den).alias("d")))
    return F.transform(operands, lambda o: _decimal_quotient(o["n"], o["d"], multiplier, places))[0]


def _decimal_path(num: Column, den: Column, multiplier: int, places: int) -> Column:
    return _decimal_quotient(_as_whole_tenths(num), _as_whole_tenths(den), multiplier, places)


def _decimal_quotient(n: Column, d: Column, multiplier: int, places: int) -> Column:
    a = F.abs(n) * F.lit(multiplier).cast(_WHOLE)
    b = F.abs(d)
    top = a + b
    two_b = b * F.lit(2).cast(_WHOLE)
    # floor(top / two_b) without inexact decimal division: subtract the
    # remainder first, so the division below is exact.
    whole = ((top - top % two_b) / two_b).cast(_WHOLE)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -whole).otherwise(whole)
    # Divide in decimal, then convert once, so a huge quotient rounds once.
    return (signed / F.lit(10 ** places).cast(_WHOLE)).cast("double")


def exact_ratio(numerator, denominator, scale_by: int = 1, places: int = 2, many_rows: bool = False) -> Column:
    """round(numerator * scale_by / denominator, places), exact, half away from zero.

    Both operands may be integral or decimal with at most one decimal place.
    Returns a double; null when either operand is null or the denominator is 0.
    Operands that fit 64-bit arithmetic take a long-integer path; larger ones a
    decimal(38, 0) path.  Both round the same exact quotient.  With `many_rows` the
    code stays short enough to be compiled; the operands can't hold a subquery then.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    multiplier = 2 * scale_by * 10 ** places
    fast, fits = _long_path(num, den, multiplier)
    fast = fast / F.lit(float(10 ** places)) if places else fast
    value = F.when(fits, fast).otherwise(
        (_bound_decimal_path if many_rows else _decimal_path)(num, den, multiplier, places))
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        value + F.lit(0.0))


def exact_mean(total, count, places: int = 0) -> Column:
    """Mean total / count rounded exactly, half away from zero, as a double."""
    return exact_ratio(total, count, 1, places)
