"""Text normalisation for addresses, wallets and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart.functions.amounts import trimmed


def normalize_address(c) -> Column:
    """Lower-cased address with white space trimmed from both ends; null stays null."""
    return F.lower(trimmed(c))


def slug(c) -> Column:
    """Lower-cased text with every run of non-alphanumerics replaced by ``_``."""
    return F.regexp_replace(F.lower(c if not isinstance(c, str) else F.col(c)), r"[^a-z0-9]+", "_")
