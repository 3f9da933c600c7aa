"""Reference SQL (DuckDB) for the marts over all products; see ``sql_common``."""

from flowmart.plans.bridge_sql import BRIDGE_DAILY_OVERALL_SQL
from flowmart.plans.pools_sql import POOL_PROTOCOL_TVL_SQL, SWAP_DAILY_SQL
from flowmart.plans.sql_common import addr, dt

LOGS = f"""
logs AS (
  SELECT 'bridge' AS product, transaction_hash AS k0, log_index::VARCHAR AS k1, timestamp_ AS epoch,
         {addr("CASE entity WHEN 'AssetsLocked' THEN recipient WHEN 'AssetsUnlocked' THEN sender END")} AS wallet FROM bridge_events
  UNION ALL SELECT 'loans', transaction_hash, log_index::VARCHAR, timestamp_, {addr('borrower')} FROM trove_updates
  UNION ALL SELECT 'swaps', transaction_hash, log_index::VARCHAR, timestamp_, {addr('to_address')} FROM pool_swaps
  UNION ALL SELECT 'liquidity', transaction_hash, log_index::VARCHAR, timestamp_, {addr('sender')} FROM pool_events WHERE kind IN ('mint', 'burn')
  UNION ALL SELECT 'market', transaction_hash, log_index::VARCHAR, timestamp_, {addr('wallet')} FROM market_events
  UNION ALL SELECT 'stakes', stake_id, '', initialized_at, {addr('staker.id')} FROM stakes
),
acts AS (SELECT *, {dt('epoch')} AS date FROM logs WHERE wallet <> '')"""

KPI_DAILY_SQL = f"""WITH {LOGS.strip()},
days AS (SELECT unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date
         FROM (SELECT {dt('epoch')} AS date FROM logs WHERE product NOT IN ('market', 'stakes'))),
users AS (SELECT date, count(DISTINCT wallet) AS active_users FROM acts WHERE product NOT IN ('market', 'stakes') GROUP BY date),
firsts AS (SELECT first_date, count(*) AS n FROM (SELECT wallet, min(date) AS first_date FROM acts
           WHERE product NOT IN ('market', 'stakes') GROUP BY wallet) GROUP BY first_date),
b AS (SELECT date, tvl_usd FROM ({BRIDGE_DAILY_OVERALL_SQL})),
p AS (SELECT date, protocol_tvl_carried FROM ({POOL_PROTOCOL_TVL_SQL})),
s AS (SELECT date, volume_usd, fees_usd FROM ({SWAP_DAILY_SQL})),
f AS (SELECT days.date, coalesce((SELECT arg_max(tvl_usd, b.date) FROM b WHERE b.date <= days.date), 0.0) AS bridge_tvl_usd,
             coalesce((SELECT arg_max(protocol_tvl_carried, p.date) FROM p WHERE p.date <= days.date), 0.0) AS pool_tvl_usd,
             coalesce((SELECT sum(n) FROM firsts WHERE first_date <= days.date), 0)::BIGINT AS total_users FROM days)
SELECT f.date, bridge_tvl_usd, pool_tvl_usd, bridge_tvl_usd + pool_tvl_usd AS total_tvl_usd, coalesce(volume_usd, 0.0) AS volume_usd,
       coalesce(fees_usd, 0.0) AS fees_usd, coalesce(active_users, 0) AS active_users, total_users
FROM f LEFT JOIN s USING (date) LEFT JOIN users USING (date)"""

WALLET_PROFILE_SQL = f"""WITH {LOGS.strip()},
named AS (SELECT DISTINCT unnest([{addr('address')}, {addr('evm_address')}]) AS wallet FROM app_records WHERE entity = 'account'),
c AS (
  SELECT wallet, count(DISTINCT (k0, k1)) FILTER (product = 'bridge') AS bridge_logs,
         count(DISTINCT (k0, k1)) FILTER (product = 'loans') AS loan_updates, count(DISTINCT (k0, k1)) FILTER (product = 'swaps') AS swaps,
         count(DISTINCT (k0, k1)) FILTER (product = 'liquidity') AS liquidity_logs,
         count(DISTINCT (k0, k1)) FILTER (product = 'stakes') AS stakes, count(DISTINCT (k0, k1)) FILTER (product = 'market') AS market_logs,
         count(DISTINCT product)::INT AS products, min(date) AS first_date, max(date) AS last_date
  FROM acts GROUP BY wallet
)
SELECT *, wallet IN (SELECT wallet FROM named WHERE wallet IS NOT NULL) AS has_account FROM c"""

WALLET_COHORTS_SQL = f"""WITH {LOGS.strip()},
weeks AS (SELECT DISTINCT wallet, (date_trunc('week', date) + INTERVAL 6 DAY)::DATE AS week FROM acts WHERE product <> 'stakes'),
firsts AS (SELECT wallet, min(week) AS cohort FROM weeks GROUP BY wallet),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
every AS (SELECT cohort, cohort_size, unnest(range(0, (date_diff('day', cohort, (SELECT max(week) FROM weeks)) // 7 + 1)))::INT AS weeks_since FROM sizes),
active AS (SELECT cohort, (date_diff('day', cohort, week) // 7)::INT AS weeks_since, count(*) AS active FROM weeks JOIN firsts USING (wallet) GROUP BY ALL)
SELECT cohort, weeks_since, cohort_size, coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM every LEFT JOIN active USING (cohort, weeks_since)"""
