"""Scalar column helpers.

All helpers build JVM-side expressions so that they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_diff(start, end) -> Column:
    """Signed number of calendar months from ``start`` to ``end``, ignoring the day.

    Jan 31 to Feb 1 is 1 month; a null on either side gives null.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def month_start(d) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(_col(d), "month")


def clip(x, lo, hi) -> Column:
    """Clamp ``x`` to ``[lo, hi]`` keeping nulls (``least``/``greatest`` alone skip them)."""
    x = _col(x)
    return F.when(x.isNotNull(), F.greatest(F.least(x, F.lit(hi)), F.lit(lo)))


def round_even(x, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals: ``rint(x * 10^places) / 10^places``."""
    x = _col(x)
    if places == 0:
        return F.rint(x)
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def reciprocal(x) -> Column:
    """``1 / x``, null when ``x`` is zero or null."""
    return F.try_divide(F.lit(1.0), _col(x).cast("double"))


def to_usd(amount, rate) -> Column:
    """Amount in the invoice currency converted with its multiplier to USD."""
    return _col(amount) * _col(rate)


def seeded_hash(seed: str, key) -> Column:
    """Unsigned integer from the first 8 hex digits of md5(seed + ':' + key).

    The same value is produced by any engine that has md5, so draws are
    repeatable across runs, partitionings and engines.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def draw_month(key, start, end, seed: str) -> Column:
    """Uniform, repeatable month from the month of ``start`` through the month of ``end``.

    Returns the first day of the drawn month; null when ``end`` is null or
    before the month of ``start``.
    """
    span = month_diff(start, end)
    offset = F.pmod(seeded_hash(seed, key), (span + 1).cast("long")).cast("int")
    return F.when(span >= 0, F.add_months(month_start(start), offset))
