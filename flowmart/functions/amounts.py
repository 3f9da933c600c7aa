"""Parsing and scaling of base-unit token amounts.

Raw amounts are integer text in base units (6, 8 or 18 implied decimals). The
exact scaled value is obtained by letting Spark read ``<digits>E-<decimals>``
as ``decimal(38,18)``; anything that is not plain digits after trimming, or
that does not fit 20 integer digits, becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,18)"

_WS_EDGES = r"^\s+|\s+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with white space (spaces, tabs, line breaks) removed from both ends."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def integer_text(c) -> Column:
    """The trimmed text when it is a non-negative base-10 integer, else null."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[0-9]+$"), t)


def scale_amount(raw, decimals) -> Column:
    """Exact ``raw / 10^decimals`` as decimal(38,18); null when unparsable or out of range."""
    digits = integer_text(raw)
    dec = F.lit(decimals) if isinstance(decimals, int) else _col(decimals)
    return F.concat(digits, F.lit("E-"), dec.cast("string")).try_cast(AMOUNT_TYPE)


def signed_amount(raw, decimals) -> Column:
    """Exact ``raw / 10^decimals`` as decimal(38,18) of trimmed integer text that may carry a
    minus sign; anything else, and values out of range, are 0 and so add nothing to a sum."""
    t = trimmed(raw)
    dec = F.lit(decimals) if isinstance(decimals, int) else _col(decimals)
    value = F.when(t.rlike(r"^-?[0-9]+$"), F.concat(t, F.lit("E-"), dec.cast("string"))).try_cast(AMOUNT_TYPE)
    return F.coalesce(value, F.lit(0).cast(AMOUNT_TYPE))


def is_bad_amount(raw) -> Column:
    """True when the trimmed text is not a non-negative integer of at most 38 digits."""
    t = trimmed(raw)
    return ~F.coalesce(t.rlike(r"^[0-9]{1,38}$"), F.lit(False))


def nan_to_null(c) -> Column:
    """Spark orders NaN above every number; turn it into null on entry."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def coerce_numeric(c, default=None) -> Column:
    """Lenient number parse of text or numbers: trimmed text that does not read as a
    finite double (empty, words, NaN, infinity) becomes ``default`` (null when unset)."""
    v = trimmed(_col(c).cast("string")).try_cast("double")
    v = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return v if default is None else F.coalesce(v, F.lit(float(default)))
