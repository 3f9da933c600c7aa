"""flowmart: Spark jobs that turn raw on-chain protocol event logs into priced,
typed staging tables and daily metric marts (bridge flows, loans, liquidity
pools, swaps, vaults, staking and stablecoin peg health).

Every operator is a function from DataFrames to a DataFrame, built from Spark's
own column expressions, joins, aggregates and windows so that Catalyst can push
filters and projections into the scans and plan the shuffles.
"""

__version__ = "0.1.0"
