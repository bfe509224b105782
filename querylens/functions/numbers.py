"""Exact arithmetic on counters and durations.

Counters are unsigned 64-bit integers, so they travel as DECIMAL(38,0) and are
divided with integer remainders rather than floating point: the rounded
hundredths are exact for any counter value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

D38 = "decimal(38,0)"


def whole_number(c: Column) -> Column:
    """A text of 1 to 20 ASCII digits (surrounding blanks ignored) as DECIMAL(20,0), else NULL."""
    t = F.regexp_replace(c, "^[ \t]+|[ \t]+$", "")
    return F.when(t.rlike(r"^[0-9]{1,20}\z"), t.try_cast("decimal(20,0)"))


def r2_hundredths(n: Column, d: Column) -> Column:
    """n/d in hundredths, rounded half-up on the magnitude; 0 when d is 0 or NULL.

    With x = 200|n| + |d| and y = 2|d| the result is floor(x / y), computed as
    (x - x mod y) / y so no step rounds.
    """
    n = F.coalesce(n.cast(D38), F.lit(0).cast(D38))
    d = F.coalesce(d.cast(D38), F.lit(0).cast(D38))
    x = (F.abs(n) * F.lit(200) + F.abs(d)).cast(D38)
    y = (F.abs(d) * F.lit(2)).cast(D38)
    q = ((x - F.pmod(x, y)) / y).cast(D38)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -q).otherwise(q)
    return F.when(d == 0, F.lit(0).cast(D38)).otherwise(signed).cast(D38)


def hundredths_text(h: Column) -> Column:
    """Exact text with two decimals for a count of hundredths, e.g. 250 -> '2.50'."""
    a = F.abs(h.cast(D38))
    whole = ((a - F.pmod(a, F.lit(100).cast(D38))) / 100).cast(D38)
    frac = F.pmod(a, F.lit(100).cast(D38)).cast("int")
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 2, "0"))


def decimal_seconds_to_us(c: Column) -> Column:
    """Seconds written as a decimal number to whole microseconds, half-up; NULL if not a number."""
    t = F.regexp_replace(c, "^[ \t]+|[ \t]+$", "")
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    us = F.round(t.try_cast("decimal(30,12)") * F.lit(1000000), 0)
    return F.when(ok, us.try_cast("bigint"))
