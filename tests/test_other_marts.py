import math
import re

import pytest

from compare import assert_same, duck
from flowmart.jobs import refresh
from flowmart.plans import market_sql, pools, pools_sql, staking


def test_vaults_refresh_matches_reference_sql(spark, sf01, tmp_path):
    assert_same(refresh.vaults_refresh(spark, sf01, str(tmp_path)), duck(sf01), market_sql.VAULTS_REFRESH_SQL, ["date"])


def test_staking_refresh_matches_reference_sql(spark, sf01, tmp_path):
    assert_same(refresh.staking_refresh(spark, sf01, str(tmp_path)), duck(sf01), market_sql.STAKING_REFRESH_SQL,
                ["period", "token"])


def test_peg_refresh_matches_reference_sql(spark, sf01, tmp_path):
    assert_same(refresh.peg_refresh(spark, sf01, str(tmp_path)), duck(sf01), market_sql.PEG_REFRESH_SQL)


EXTRA = [
    (pools.protocol_fees_from, pools_sql.POOL_PROTOCOL_FEES_SQL, ["date"]),
    (pools.protocol_volume_from, pools_sql.POOL_PROTOCOL_VOLUME_SQL, ["date"]),
    (pools.protocol_tvl_from, pools_sql.POOL_PROTOCOL_TVL_SQL, ["date"]),
    (pools.efficiency_from, pools_sql.POOL_EFFICIENCY_SQL, ["pool"]),
    (pools.summary_from, pools_sql.POOL_SUMMARY_SQL, None),
    (staking.epoch_summary_from, market_sql.STAKE_EPOCH_SUMMARY_SQL, ["epoch", "symbol"]),
]


@pytest.mark.parametrize("fn,sql,key", EXTRA, ids=[c[0].__name__ for c in EXTRA])
def test_more_marts_match_reference_sql(spark, sf01, fn, sql, key):
    assert_same(fn(spark, sf01), duck(sf01), sql, key)
