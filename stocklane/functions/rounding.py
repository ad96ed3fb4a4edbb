"""Exact two-decimal rounding for report measures.

Reports round means, sums and percentages to two decimals, halves away from zero, on the
exact value. Rounding a double (``round(avg(x), 2)``) goes wrong whenever the binary value of
a half lies just below it, so measures are carried as exact decimals and the last step is
integer arithmetic that stays inside whole-stage codegen:

    hundredths = (200 * |num| + den) div (2 * den), with the sign of num

which equals ``round_half_away(100 * num / den)`` without forming the inexact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale at which double inputs (money, fractions) are made exact before summing. Source
# money and fractions carry at most two decimals, so six leaves ample room.
EXACT_SCALE = 6
EXACT_DECIMAL = f"decimal(38,{EXACT_SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(col: Column | str) -> Column:
    """A number as an exact decimal. One with more than six decimals raises, rather than lose some;
    the noise of binary fractions does not count."""
    c = _col(col)
    kept = c.cast(EXACT_DECIMAL)
    lost = F.abs(kept.cast("double") - c.cast("double")) > F.greatest(F.lit(1.0), F.abs(c.cast("double"))) * 1e-9
    return F.when(lost, F.raise_error(F.lit(f"a measure has more than {EXACT_SCALE} decimals"))).otherwise(kept)


def ratio_r2(num: Column, den: Column) -> Column:
    """``num / den`` rounded to two decimals, halves away from zero, as a double.

    ``num`` is an exact number (integer or decimal); ``den`` an integer. NULL when either
    side is NULL or ``den`` is zero.
    """
    n = exact(num)
    d = den.cast("long")
    ad = F.abs(d)
    hundredths = F.call_function("div", F.abs(n) * F.lit(200) + ad, ad * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -hundredths).otherwise(hundredths)
    return F.when(d != 0, signed.cast("double") / F.lit(100.0))


def mean_r2(col: Column | str) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded; NULL when there are none."""
    c = _col(col)
    return ratio_r2(F.sum(exact(c)), F.count(c))


def sum_r2(col: Column | str) -> Column:
    """Aggregate: exact sum rounded to two decimals."""
    return ratio_r2(F.sum(exact(_col(col))), F.lit(1))


def pct_r2(part: Column, whole: Column) -> Column:
    """``100 × part ÷ whole`` rounded to two decimals; NULL when ``whole`` is 0 or NULL."""
    return ratio_r2(part.cast("long") * F.lit(100), whole)
