"""Numeric coercion and rounding.

Measures arrive as JSON numbers or as text. A value is numeric when its text,
stripped of white space, is a plain decimal number: an optional sign, digits
with an optional fraction (or a fraction alone) and an optional exponent.
Spark's own string-to-double cast also accepts ``NaN``, ``Infinity``, ``1d``
and hexadecimal forms, so the cast is guarded by a pattern; NaN never leaves
these functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions._col import as_col
from meteolake.functions.text import strip_text

# A plain decimal number: sign, digits with optional fraction or a bare
# fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = as_col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_decimal(stripped) -> Column:
    """Already-stripped text to double when it is a plain decimal, else NULL
    (may still be infinite when the exponent overflows)."""
    t = as_col(stripped)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def finite(value) -> Column:
    """The value when finite; NULL for NaN, infinities and NULL."""
    v = as_col(value)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def whole_int(value) -> Column:
    """The value as an int when it is a whole number within int range."""
    v = as_col(value)
    return F.when((v == F.floor(v)) & (F.abs(v) <= F.lit(2147483647.0)), v.cast("int"))


def coerce_numeric(c) -> Column:
    """Text or number to double; anything that is not a finite decimal is NULL."""
    return finite(parse_decimal(strip_text(as_col(c).cast("string"))))


def coerce_integral(c) -> Column:
    """As :func:`coerce_numeric`, kept only when the value is a whole int."""
    return whole_int(parse_decimal(strip_text(as_col(c).cast("string"))))


def round_half_even(c, places: int = 2) -> Column:
    """Round to ``places`` decimals as ``rint(x * 10**places) / 10**places``.

    Ties go to the even neighbour in binary floating point (0.125 gives 0.12,
    0.545 gives 0.55), unlike Spark's ``round`` and ``bround``, which round
    the decimal expansion. A result of -0.0 is returned as 0.0.
    """
    scale = float(10**places)
    rounded = F.rint(nan_to_null(c) * F.lit(scale)) / F.lit(scale)
    return F.when(rounded == 0.0, F.lit(0.0)).otherwise(rounded)
