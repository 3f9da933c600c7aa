"""Dimensions shared by the marts: one price per asset, tokens and pools.

All three are small, fixed-size tables (they follow the token and pool
registries, not the event volume). They are built once per query plan and
joined with a size-checked broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.functions.amounts import nan_to_null
from flowmart.functions.text import normalize_address

# Decimals used for a token the registry does not know.
DEFAULT_DECIMALS = 18


def price_snapshot(price_quotes: DataFrame) -> DataFrame:
    """(price_id, usd): the newest non-null quote of each asset.

    One snapshot is applied to all history: metrics value past flows at
    today's price. A snapshot without any price is an error, as all flows would count as 0.
    """
    q = price_quotes.select("price_id", nan_to_null("usd").alias("usd"), "quoted_at").where(
        F.col("usd").isNotNull()
    )
    newest = q.groupBy("price_id").agg(F.max_by("usd", "quoted_at").alias("usd"))
    # one row of all assets exists even without a quote, and so can fail the query
    listed = newest.agg(F.collect_list(F.struct("price_id", "usd")).alias("prices"))
    return listed.select(F.inline(F.when(F.size("prices") == 0, F.raise_error(F.lit("the price snapshot is empty"))).otherwise(F.col("prices"))))


def token_dimension(token_registry: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """One row per token contract: lower-cased ``address``, canonical ``symbol``
    (the alias it stands for, else its own symbol), ``raw_symbol``, ``token_type``,
    ``decimals``, ``pegged`` and ``usd_rate`` (1.0 for pegged tokens, else the
    price snapshot; null when unpriced)."""
    prices = price_snapshot(price_quotes)
    reg = token_registry.select(
        normalize_address("address").alias("address"),
        F.col("symbol").alias("raw_symbol"),
        F.coalesce("alias", "symbol").alias("symbol"),
        "token_type", "price_id", "decimals",
        F.coalesce("pegged", F.lit(False)).alias("pegged"),
    )
    return reg.join(prices, "price_id", "left").select(
        "address", "raw_symbol", "symbol", "token_type", "decimals", "pegged",
        F.when(F.col("pegged"), F.lit(1.0)).otherwise(F.col("usd")).alias("usd_rate"),
    )


def symbol_dimension(token_registry: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Lookup by any registry symbol (aliases included): ``lookup_symbol`` to the
    canonical ``symbol``, its ``decimals``, ``usd_rate``, ``pegged`` and ``token_type``."""
    tokens = token_dimension(token_registry, price_quotes)
    return tokens.groupBy(F.col("raw_symbol").alias("lookup_symbol")).agg(
        F.min_by(F.struct("symbol", "decimals", "usd_rate", "pegged", "token_type"), "address").alias("t")
    ).select("lookup_symbol", "t.*")


def pool_dimension(pool_registry: DataFrame, token_registry: DataFrame,
                   price_quotes: DataFrame) -> DataFrame:
    """One row per pool: lower-cased ``address``, ``pool`` name, ``display_name``,
    ``token0``/``token1`` as listed, and per leg the canonical symbol
    (``symbol0``/``symbol1``), ``decimals0/1``, ``rate0/1`` and ``pegged0/1``."""
    syms = symbol_dimension(token_registry, price_quotes)
    pools = pool_registry.select(
        normalize_address("address").alias("address"), "pool", "display_name", "token0", "token1"
    )
    for i in (0, 1):
        leg = syms.select(
            F.col("lookup_symbol").alias(f"token{i}"),
            F.col("symbol").alias(f"symbol{i}"),
            F.col("decimals").alias(f"decimals{i}"),
            F.col("usd_rate").alias(f"rate{i}"),
            F.col("pegged").alias(f"pegged{i}"),
            F.col("token_type").alias(f"type{i}"),
        )
        pools = pools.join(leg, f"token{i}", "left")
    return pools.select(
        "address", "pool", "display_name", "token0", "token1",
        "symbol0", "symbol1", "decimals0", "decimals1", "rate0", "rate1",
        F.coalesce("pegged0", F.lit(False)).alias("pegged0"),
        F.coalesce("pegged1", F.lit(False)).alias("pegged1"),
        "type0", "type1",
    )


def pegged_stablecoin(tokens: DataFrame) -> DataFrame:
    """Canonical symbols of the pegged stablecoin(s): pegged and of type stablecoin."""
    return tokens.where(F.col("pegged") & (F.col("token_type") == "stablecoin")).select("symbol").distinct()
