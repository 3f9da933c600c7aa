import pytest

from compare import assert_same, duck
from flowmart.plans import bridge, bridge_sql

CASES = [
    (bridge.staging_from, bridge_sql.BRIDGE_STAGING_SQL, ["transaction_hash", "log_index"]),
    (bridge.daily_overall_from, bridge_sql.BRIDGE_DAILY_OVERALL_SQL, ["date"]),
    (bridge.daily_tvl_from, bridge_sql.BRIDGE_DAILY_TVL_SQL, ["date"]),
    (bridge.ledger_from, bridge_sql.BRIDGE_LEDGER_SQL, ["transaction_hash", "log_index"]),
    (bridge.daily_by_token_from, bridge_sql.BRIDGE_DAILY_BY_TOKEN_SQL, ["date", "symbol"]),
    (bridge.token_summary_from, bridge_sql.BRIDGE_TOKEN_SUMMARY_SQL, ["symbol"]),
    (bridge.summary_from, bridge_sql.BRIDGE_SUMMARY_SQL, None),
    (bridge.health_from, bridge_sql.BRIDGE_HEALTH_SQL, None),
    (bridge.top_tokens_from, bridge_sql.BRIDGE_TOP_TOKENS_SQL, ["rank"]),
    (bridge.user_segments_from, bridge_sql.BRIDGE_USER_SEGMENTS_SQL, ["segment"]),
    (bridge.period_comparison_from, bridge_sql.BRIDGE_PERIOD_COMPARISON_SQL, ["period", "measure"]),
    (bridge.active_users_from, bridge_sql.BRIDGE_ACTIVE_USERS_SQL, ["period"]),
    (bridge.daily_volume_from, bridge_sql.BRIDGE_DAILY_VOLUME_SQL, ["date"]),
    (bridge.weekly_from, bridge_sql.BRIDGE_WEEKLY_SQL, ["week_end"]),
    (bridge.monthly_from, bridge_sql.BRIDGE_MONTHLY_SQL, ["month_end"]),
    (bridge.user_metrics_from, bridge_sql.BRIDGE_USER_METRICS_SQL, ["wallet"]),
    (bridge.token_users_from, bridge_sql.BRIDGE_TOKEN_USERS_SQL, ["symbol"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_bridge_matches_reference_sql(spark, sf01, fn, sql, key):
    assert_same(fn(spark, sf01), duck(sf01), sql, key)
