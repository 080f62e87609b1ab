"""Money sums, guarded ratios and the two rounding rules.

Money stays DECIMAL until output. Ratios computed where the source system
rounds in SQL use half away from zero (``round``); ratios it rounds later use
half-even (``bround``). Division goes through ``try_divide`` behind a guard so
ANSI mode never raises on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(20,2)"
RATE_SUM = "decimal(20,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of a money column with NULL counting 0, as DECIMAL(20,2)."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY_SUM)


def count_sum(c) -> Column:
    """Sum of a count column with NULL counting 0, as BIGINT."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("long")


def zero_money(c) -> Column:
    return F.coalesce(_col(c), F.lit(0)).cast(MONEY_SUM)


def zero_count(c) -> Column:
    return F.coalesce(_col(c), F.lit(0)).cast("long")


def ratio_half_up(num, den, places: int = 2) -> Column:
    """``round(num / den, places)`` half away from zero when ``den > 0``, else 0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, F.round(F.try_divide(num, den), places)).otherwise(F.lit(0)).cast(MONEY_SUM)


def ratio_half_even(num, den, places: int = 2) -> Column:
    """``bround(num / den, places)`` when ``den > 0``, else 0."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, F.bround(F.try_divide(num, den), places)).otherwise(F.lit(0))


def percent_half_even(num, den, places: int = 1) -> Column:
    """``100 * num / den`` rounded half-even, 0 unless ``den > 0``; DOUBLE."""
    num, den = _col(num), _col(den)
    return (
        F.when(den > 0, F.bround(F.try_divide(num * 100, den), places)).otherwise(F.lit(0)).cast("double")
    )


def percent_over_floor_one(num, den, places: int = 1) -> Column:
    """``100 * num / max(den, 1)`` rounded half-even; DOUBLE."""
    num, den = _col(num), _col(den)
    return F.bround(F.try_divide(num * 100, F.greatest(den, F.lit(1))), places).cast("double")


def trend(current, previous) -> Column:
    """``up`` when current >= previous (ties are up), else ``down``."""
    return F.when(_col(current) >= _col(previous), F.lit("up")).otherwise(F.lit("down"))


def integer_half_even(num: str, den: str) -> Column:
    """Exact ``num / den`` rounded half to even, for integral columns ``num >= 0``
    and ``den > 0`` (names of DECIMAL(38,0) or integer columns).

    Decimal division keeps only a few places at this width, which can move a
    value that sits just below a rounding tie onto it; the exact remainder
    decides ties instead. The quotient is computed in DECIMAL(38,0), so a
    result too large for it fails under ANSI mode rather than wrapping.
    """
    whole = "decimal(38,0)"
    n, d = F.col(num).cast(whole), F.col(den).cast(whole)
    r = (n % d).cast(whole)
    q = ((n - r) / d).cast(whole)
    bump = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    return (q + F.when(bump, F.lit(1)).otherwise(F.lit(0))).cast(whole)
