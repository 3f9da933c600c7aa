"""Division with explicit zero handling (ANSI mode raises on x/0)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_inf(num, den) -> Column:
    """num / den; positive infinity when den is 0 (a deliberate marker)."""
    d = _col(den).cast("double")
    return F.when(d == 0, F.lit(INF)).otherwise(F.try_divide(_col(num).cast("double"), d))


def change(cur, prev) -> Column:
    """Fractional change cur / prev - 1; null on a zero or null base."""
    return safe_ratio(cur, prev) - F.lit(1.0)


def pct_change(cur, prev, absolute_base: bool = False) -> Column:
    """(cur - prev) / prev x 100; null on a zero or null base."""
    p = _col(prev).cast("double")
    base = F.abs(p) if absolute_base else p
    return F.try_divide(_col(cur).cast("double") - p, base) * F.lit(100.0)


def finite_or_zero(c) -> Column:
    """Null, NaN and infinities become 0."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(0.0)).otherwise(c)
