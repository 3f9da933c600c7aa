"""Declared schemas of the raw tables.

Raw amounts stay text: the indexer lands base-unit integers that can exceed any
numeric type, and dirty values must survive until they are parsed on purpose.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*specs):
    return StructType([StructField(name, dtype, True) for name, dtype in specs])


S, L, TS = StringType(), LongType(), TimestampType()

TOKEN_REGISTRY = _fields(
    ("address", S), ("symbol", S), ("alias", S), ("token_type", S),
    ("price_id", S), ("decimals", IntegerType()), ("pegged", BooleanType()),
)
POOL_REGISTRY = _fields(
    ("address", S), ("pool", S), ("display_name", S), ("token0", S), ("token1", S),
)
PRICE_QUOTES = _fields(("price_id", S), ("usd", DoubleType()), ("quoted_at", TS))

_SYMBOL = StructType([StructField("symbol", S, True)])
POOL_DAY_STATS = _fields(
    ("stat_id", S), ("kind", S), ("day_start", L),
    ("pool", StructType([
        StructField("id", S, True), StructField("name", S, True),
        StructField("token0", _SYMBOL, True), StructField("token1", _SYMBOL, True),
    ])),
    ("total0", S), ("total1", S),
)
BRIDGE_EVENTS = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("entity", S), ("token", S), ("amount", S), ("sender", S), ("recipient", S),
    ("chain", S), ("landed_at", TS),
)
TROVE_UPDATES = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("borrower", S), ("principal", S), ("coll", S), ("stake", S), ("interest", S),
    ("operation", S), ("landed_at", TS),
)
TROVE_LIQUIDATIONS = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("borrower", S), ("debt", S), ("coll", S), ("liquidated_principal", S),
    ("liquidated_interest", S),
)
TOKEN_TRANSFERS = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("token", S), ("from_address", S), ("to_address", S), ("value", S), ("landed_at", TS),
)
POOL_EVENTS = _fields(
    ("transaction_hash", S), ("log_index", L), ("timestamp_", L), ("kind", S),
    ("pool", S), ("sender", S), ("to_address", S), ("amount0", S), ("amount1", S),
)
POOL_SWAPS = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("pool", S), ("sender", S), ("to_address", S), ("amount0_in", S),
    ("amount0_out", S), ("amount1_in", S), ("amount1_out", S),
)
RESERVE_SYNCS = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("pool", S), ("reserve0", S), ("reserve1", S), ("landed_at", TS),
)
STAKES = _fields(
    ("stake_id", S), ("staker", StructType([StructField("id", S, True)])),
    ("initialized_at", L), ("amount", S), ("token", S), ("selected_lock_duration", L),
    ("lock_duration", L), ("is_permanent", BooleanType()), ("unlock_at", L),
    ("total_earned", S), ("is_withdrawn", BooleanType()), ("withdrawn_at", L),
    ("withdrawn_amount", S),
)
MARKET_ITEMS = _fields(("item_key", S), ("item", S))
MARKET_EVENTS = _fields(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("timestamp_", L),
    ("kind", S), ("item_key", S), ("amount", S), ("wallet", S),
)
_HASH = StructType([StructField("hash", S, True)])
TX_RECORDS = _fields(
    ("transaction_hash", S), ("source", S), ("contract_name", S), ("contract_address", S),
    ("called_at", S), ("method", S), ("block_number", L), ("fee", _fields(("value", S))),
    ("sender", _HASH), ("receiver", _HASH), ("has_error", BooleanType()),
    ("decoded_input", _fields(("parameters", ArrayType(_fields(("name", S), ("value", S)))))),
    ("from_address", S), ("to_address", S), ("gas_used", L), ("status", L), ("gas_price", L),
)
APP_RECORDS = _fields(
    ("record_id", L), ("entity", S), ("created_at", S), ("updated_at", S), ("address", S),
    ("evm_address", S), ("auth_user_id", S), ("has_modified_username", BooleanType()),
    ("metadata", _fields(("nickname", S), ("visits", L))), ("token_preference", S),
    ("terms_accepted_at", S), ("uuid", S), ("email", S), ("country_code", S),
    ("preferred_currency", S), ("display_currency", S), ("sats_tag", S),
    ("last_accepted_terms", S), ("last_accepted_privacy_policy", S), ("account_status", S),
    ("referral_source", S), ("withdrawal_addresses", _fields(("lightning", S), ("onchain", S))),
    ("chain_connection", _fields(("address", S), ("status", S))),
)

RAW = {
    "token_registry": TOKEN_REGISTRY,
    "pool_registry": POOL_REGISTRY,
    "price_quotes": PRICE_QUOTES,
    "pool_day_stats": POOL_DAY_STATS,
    "bridge_events": BRIDGE_EVENTS,
    "trove_updates": TROVE_UPDATES,
    "trove_liquidations": TROVE_LIQUIDATIONS,
    "token_transfers": TOKEN_TRANSFERS,
    "pool_events": POOL_EVENTS,
    "pool_swaps": POOL_SWAPS,
    "reserve_syncs": RESERVE_SYNCS,
    "stakes": STAKES,
    "market_items": MARKET_ITEMS,
    "market_events": MARKET_EVENTS,
    "tx_records": TX_RECORDS,
    "app_records": APP_RECORDS,
}

LOG_KEY = ["transaction_hash", "log_index"]
