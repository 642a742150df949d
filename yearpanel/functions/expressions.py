"""Column expressions shared by the panel operators.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation.  Two rounding rules matter:

* Cleaning rounds a raw measure as ``rint(x * 100) / 100``: the product is
  computed in binary floating point and ties go to the even neighbour, so
  ``2.125`` gives ``2.12`` and ``1.005`` gives ``1.0``.
* Reports average already rounded values and round the *exact* mean with
  ties away from zero.  Sums of doubles depend on partition order, so means
  are computed from integer sums (hundredths for the rates, people for the
  headcount) with decimal arithmetic, which makes the result independent of
  how the data is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: every
# Unicode space (tabs, no-break and ideographic spaces included) plus the
# four information-separator controls U+001C to U+001F.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """NaN counts as missing, as in the source data's conventions."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def clean_rate(c: str | Column) -> Column:
    """Round a rate to 2 places, half to even on ``x * 100``; NaN to null.

    Adding ``0.0`` turns a negative zero into a positive one.
    """
    x = nan_to_null(c)
    return F.rint(x * 100) / 100 + F.lit(0.0)


def clean_headcount(c: str | Column) -> Column:
    """Round a headcount to a whole number, half to even, as a bigint."""
    return F.rint(nan_to_null(c)).cast("long")


def strict_int_year(c: str | Column, what: str = "year") -> Column:
    """Cast a year stored as a double to int; a missing year fails the job."""
    x = col_(c)
    return F.when(
        x.isNull(), F.raise_error(F.lit(f"missing {what} in input row"))
    ).otherwise(x.cast("int"))


def decade(year: str | Column) -> Column:
    """Year to decade: ``year - year mod 10`` (1974 gives 1970)."""
    y = col_(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient ``a div b`` (truncated toward zero) as a bigint."""
    return F.call_function("div", a, b)


def unit_sum(c: str | Column, scale: int) -> Column:
    """Aggregate: exact sum of a measure with ``scale`` units per value.

    ``scale`` is 100 for the 2-place rates and 1 for the headcount.  Rows are
    added as bigints, far faster than decimals; headcounts are added as
    millions and remainder, so that no sum overflows.
    """
    if scale == 1:
        people, million = col_(c).cast("long"), F.lit(1_000_000)
        millions = F.sum(int_div(people, million)).cast("decimal(20,0)") * million
        return (millions + F.sum(people % million).cast("decimal(20,0)")).cast("decimal(38,0)")
    return F.sum(F.rint(col_(c) * scale).cast("long")).cast("decimal(38,0)")


def round_half_away_ratio(
    total: Column, count: Column, scale: int, digits: int
) -> Column:
    """Round ``total / (count * scale)`` to ``digits`` places, ties away from 0.

    ``total`` is an exact integer sum (decimal(38,0)) and ``count`` the number
    of summed values.  The quotient is formed in integer arithmetic, so the
    result is the correctly rounded exact mean.  Null when ``count`` is 0.
    """
    p = 10**digits
    n = count.cast("decimal(38,0)")
    denominator = n * F.lit(2 * scale)
    magnitude = F.abs(total) * F.lit(2 * p) + n * F.lit(scale)
    q = int_div(magnitude, denominator)
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(count > 0, signed.cast("double") / F.lit(float(p)) + F.lit(0.0))


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Unrounded mean ``total / (count * scale)`` as a double; null if empty.

    ``total`` is an exact integer sum, so the result does not depend on the
    order in which partitions were added.
    """
    return F.when(
        count > 0, total.cast("double") / (count.cast("double") * F.lit(float(scale)))
    )


def mean_rounded(c: str | Column, scale: int, digits: int) -> Column:
    """Aggregate: exact mean of non-null values rounded half away from zero."""
    x = col_(c)
    return round_half_away_ratio(unit_sum(x, scale), F.count(x), scale, digits)


def mean_exact(c: str | Column, scale: int) -> Column:
    """Aggregate: exact unrounded mean of non-null values (double)."""
    x = col_(c)
    return exact_mean(unit_sum(x, scale), F.count(x), scale)


def scale_of(measure: str) -> int:
    """Units per value: 1 for the whole-number headcount, 100 for rates."""
    return 1 if measure == "population_total" else 100


def percent_half_even(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded to ``digits`` places, ties to even.

    Exact: the rounding is decided on integers, never on a binary fraction.
    Null when ``whole`` is 0.
    """
    p = 10**digits
    num = part.cast("decimal(38,0)") * F.lit(100 * p)
    den = whole.cast("decimal(38,0)")
    q = int_div(num, den)
    r = num - q.cast("decimal(38,0)") * den
    up = (r * 2 > den) | ((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(whole > 0, rounded.cast("double") / F.lit(float(p)))


def to_decimal2(c: str | Column) -> Column:
    """A 2-place double as an exact decimal(20,2)."""
    return col_(c).cast("decimal(20,2)")


def round2_away(c: Column) -> Column:
    """Round an exact decimal to 2 places, ties away from zero, as double."""
    return F.round(c, 2).cast("double") + F.lit(0.0)


def delay_micros(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in microseconds."""
    return F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))


def whole_seconds(micros: Column) -> Column:
    """Microseconds to whole seconds, truncated toward zero."""
    return int_div(micros, F.lit(1_000_000))
