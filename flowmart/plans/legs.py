"""Two-leg staging shared by pool and swap marts: name the pool, scale every
amount column by its leg's decimals and price it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.functions.amounts import scale_amount
from flowmart.functions.text import normalize_address
from flowmart.operators.joins import lookup_join
from flowmart.plans.dims import DEFAULT_DECIMALS

# Preferred-leg rules for a pool's volume: the pegged stablecoin; else the only
# leg among these dollar tokens; else BTC when the other leg is one of these derivatives.
POOL_DOLLAR_LEGS = ["USDC", "USDT", "sPUSD"]
POOL_BTC_DERIVATIVES = ["stBTC", "rstBTC"]
SWAP_DOLLAR_LEGS = ["USDC", "USDT"]
SWAP_BTC_DERIVATIVES = ["stBTC", "rstBTC", "XBTC"]
BTC_SYMBOL = "BTC"


def attach_pool(df: DataFrame, pools: DataFrame, pool_col: str = "pool") -> DataFrame:
    """Inner join on the lower-cased pool address; logs of unknown pools are dropped.
    Adds ``pool`` (name), ``token0``/``token1`` and the leg attributes."""
    keyed = df.withColumn("_pool_addr", normalize_address(pool_col)).drop(pool_col)
    dim = pools.withColumnRenamed("address", "_pool_addr")
    return lookup_join(keyed, dim, "_pool_addr", "inner")


def scale_legs(df: DataFrame, leg_columns: dict[str, int]) -> DataFrame:
    """Replace each raw amount column by its scaled value and add ``<c>_usd``.

    ``leg_columns`` maps a raw column to its leg (0 or 1)."""
    new = {}
    for c, leg in leg_columns.items():
        dec = F.coalesce(F.col(f"decimals{leg}"), F.lit(DEFAULT_DECIMALS))
        scaled = scale_amount(c, dec)
        new[c] = scaled
        new[f"{c}_usd"] = scaled.cast("double") * F.col(f"rate{leg}")
    return df.withColumns(new)


def is_pegged_stable(leg: int) -> Column:
    return F.coalesce(F.col(f"pegged{leg}") & (F.col(f"type{leg}") == "stablecoin"), F.lit(False))


def preferred_value(v0: Column, v1: Column, dollar_legs: list[str], derivatives: list[str]) -> Column:
    """The value of the preferred leg: the pegged stablecoin; else the only leg in
    ``dollar_legs``; else BTC against one of ``derivatives``; else the larger value."""
    s0, s1 = F.col("symbol0"), F.col("symbol1")
    in0 = F.coalesce(s0.isin(dollar_legs), F.lit(False))
    in1 = F.coalesce(s1.isin(dollar_legs), F.lit(False))
    btc0 = F.coalesce((s0 == BTC_SYMBOL) & s1.isin(derivatives), F.lit(False))
    btc1 = F.coalesce((s1 == BTC_SYMBOL) & s0.isin(derivatives), F.lit(False))
    return (F.when(is_pegged_stable(0), v0).when(is_pegged_stable(1), v1)
            .when(in0 & ~in1, v0).when(in1 & ~in0, v1)
            .when(btc0, v0).when(btc1, v1)
            .otherwise(F.greatest(v0, v1)))
