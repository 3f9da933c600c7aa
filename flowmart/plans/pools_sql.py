"""Reference SQL (DuckDB) for the pool and swap marts; see ``sql_common``."""

from flowmart.plans.sql_common import DIMS, addr, dt, scale, ts

LIQ = f"""WITH {DIMS},
ev AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM pool_events WHERE kind IN ('mint', 'burn')),
liq AS (
  SELECT e.transaction_hash, e.log_index, {dt('e.timestamp_')} AS date, p.pool,
         CASE e.kind WHEN 'mint' THEN 'deposit' ELSE 'withdrawal' END AS type, {addr('e.sender')} AS sender,
         {scale('e.amount0', 'coalesce(p.decimals0, 18)')} AS amount0,
         {scale('e.amount1', 'coalesce(p.decimals1, 18)')} AS amount1,
         CAST({scale('e.amount0', 'coalesce(p.decimals0, 18)')} AS DOUBLE) * p.rate0 AS amount0_usd,
         CAST({scale('e.amount1', 'coalesce(p.decimals1, 18)')} AS DOUBLE) * p.rate1 AS amount1_usd,
         p.token0, p.token1, p.rate0, p.rate1
  FROM ev e JOIN pools p ON p.address = {addr('e.pool')}
),
liq2 AS (SELECT *, coalesce(amount0_usd, 0) + coalesce(amount1_usd, 0) AS value_usd FROM liq),
pd AS (
  SELECT pool, date,
         coalesce(sum(value_usd) FILTER (WHERE type = 'deposit'), 0.0) AS deposits_usd,
         coalesce(sum(value_usd) FILTER (WHERE type = 'withdrawal'), 0.0) AS withdrawals_usd,
         sum(CASE WHEN type = 'deposit' THEN 1 ELSE -1 END * coalesce(amount0_usd, 0)) AS n0,
         sum(CASE WHEN type = 'deposit' THEN 1 ELSE -1 END * coalesce(amount1_usd, 0)) AS n1,
         count(*) AS tx_count, count(DISTINCT sender) AS users
  FROM liq2 GROUP BY pool, date
)"""

POOL_LIQUIDITY_STAGING_SQL = LIQ + """
SELECT transaction_hash, log_index, date, pool, type, sender, amount0, amount1, amount0_usd, amount1_usd, value_usd
FROM liq2"""

POOL_DAYS = LIQ + """,
t AS (
  SELECT *, deposits_usd - withdrawals_usd AS net_flow_usd,
         sum(deposits_usd - withdrawals_usd) OVER w AS tvl_usd, sum(n0) OVER w AS tvl0_usd, sum(n1) OVER w AS tvl1_usd
  FROM pd WINDOW w AS (PARTITION BY pool ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

POOL_DAILY_TVL_SQL = POOL_DAYS + """
SELECT pool, date, deposits_usd, withdrawals_usd, net_flow_usd, tvl0_usd, tvl1_usd, tvl_usd, tx_count, users,
       CASE WHEN withdrawals_usd = 0 THEN 'Infinity'::DOUBLE ELSE deposits_usd / withdrawals_usd END AS flow_ratio,
       tvl_usd - lag(tvl_usd) OVER o AS tvl_change,
       CASE WHEN lag(tvl_usd) OVER o = 0 THEN NULL
            ELSE (tvl_usd - lag(tvl_usd) OVER o) / lag(tvl_usd) OVER o * 100 END AS tvl_pct_change,
       avg(deposits_usd) OVER w7 AS deposits_ma7, avg(withdrawals_usd) OVER w7 AS withdrawals_ma7,
       avg(net_flow_usd) OVER w7 AS net_flow_ma7, avg(tvl_usd) OVER w7 AS tvl_ma7
FROM t
WINDOW o AS (PARTITION BY pool ORDER BY date),
       w7 AS (PARTITION BY pool ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

POOLS_REFRESH_SQL = LIQ + """
SELECT pool, date, deposits_usd, withdrawals_usd, deposits_usd - withdrawals_usd AS net_flow_usd,
       sum(deposits_usd - withdrawals_usd) OVER (PARTITION BY pool ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tvl_usd, tx_count, users
FROM pd"""

POOL_TVL_SNAPSHOT_SQL = LIQ + """
SELECT pool, any_value(token0) AS token0, any_value(token1) AS token1,
       CASE WHEN bool_and(rate0 IS NOT NULL AND rate1 IS NOT NULL)
            THEN sum(CASE WHEN type = 'deposit' THEN value_usd ELSE -value_usd END) END AS tvl_usd,
       min(date) AS first_date, max(date) AS last_date, count(*) AS tx_count, count(DISTINCT sender) AS users
FROM liq2 GROUP BY pool"""

STATS = f"""WITH {DIMS},
s AS (SELECT DISTINCT ON (stat_id, kind) * FROM pool_day_stats WHERE pool IS NOT NULL),
j AS (
  SELECT s.stat_id, s.kind, CAST(make_timestamp(s.day_start * 1000000) AS DATE) AS date, p.pool, p.display_name,
         coalesce(y0.symbol, s.pool.token0.symbol) AS symbol0, coalesce(y1.symbol, s.pool.token1.symbol) AS symbol1,
         {scale('s.total0', 'coalesce(y0.decimals, 18)')} AS amount0,
         {scale('s.total1', 'coalesce(y1.decimals, 18)')} AS amount1,
         y0.usd_rate AS r0, y1.usd_rate AS r1
  FROM s JOIN pools p ON p.address = {addr('s.pool.id')}
  LEFT JOIN symbols y0 ON y0.lookup_symbol = s.pool.token0.symbol
  LEFT JOIN symbols y1 ON y1.lookup_symbol = s.pool.token1.symbol
),
stats AS (
  SELECT stat_id, kind, date, pool, display_name, symbol0, symbol1, amount0, amount1,
         CAST(amount0 AS DOUBLE) * r0 AS amount0_usd, CAST(amount1 AS DOUBLE) * r1 AS amount1_usd,
         CAST(amount0 AS DOUBLE) * r0 + CAST(amount1 AS DOUBLE) * r1 AS total_usd
  FROM j
)"""

POOL_STATS_STAGING_SQL = STATS + """
SELECT * FROM stats"""

POOL_DAILY_FEES_SQL = STATS + """
SELECT pool, date, coalesce(sum(amount0_usd), 0.0) AS fees0_usd, coalesce(sum(amount1_usd), 0.0) AS fees1_usd,
       coalesce(sum(total_usd), 0.0) AS total_fees_usd
FROM stats WHERE kind = 'fees' GROUP BY pool, date"""

POOL_VOLUME_TOTALS_SQL = STATS + """
SELECT pool, coalesce(sum(amount0_usd), 0.0) AS volume0_usd, coalesce(sum(amount1_usd), 0.0) AS volume1_usd,
       coalesce(sum(amount0_usd), 0.0) + coalesce(sum(amount1_usd), 0.0) AS total_usd,
       (coalesce(sum(amount0_usd), 0.0) + coalesce(sum(amount1_usd), 0.0)) / 2 AS avg_usd
FROM stats WHERE kind = 'volume' GROUP BY pool"""

VOLUME_DAYS = STATS + """,
v AS (SELECT * FROM stats WHERE kind = 'volume' QUALIFY row_number() OVER (PARTITION BY pool, date ORDER BY stat_id DESC) = 1),
pv AS (
  SELECT v.*, CASE
      WHEN p.pegged0 AND y0.token_type = 'stablecoin' THEN amount0_usd
      WHEN p.pegged1 AND y1.token_type = 'stablecoin' THEN amount1_usd
      WHEN p.symbol0 IN ('USDC', 'USDT', 'sPUSD') AND p.symbol1 NOT IN ('USDC', 'USDT', 'sPUSD') THEN amount0_usd
      WHEN p.symbol1 IN ('USDC', 'USDT', 'sPUSD') AND p.symbol0 NOT IN ('USDC', 'USDT', 'sPUSD') THEN amount1_usd
      WHEN p.symbol0 = 'BTC' AND p.symbol1 IN ('stBTC', 'rstBTC') THEN amount0_usd
      WHEN p.symbol1 = 'BTC' AND p.symbol0 IN ('stBTC', 'rstBTC') THEN amount1_usd
      ELSE greatest(amount0_usd, amount1_usd) END AS volume_usd
  FROM v JOIN pools p USING (pool)
  LEFT JOIN symbols y0 ON y0.lookup_symbol = p.token0 LEFT JOIN symbols y1 ON y1.lookup_symbol = p.token1
)"""

POOL_DAILY_VOLUME_SQL = VOLUME_DAYS + """
SELECT pool, date, volume_usd, amount0_usd, amount1_usd,
       CASE WHEN amount1_usd = 0 THEN 'Infinity'::DOUBLE ELSE amount0_usd / amount1_usd END AS leg_ratio,
       avg(volume_usd) OVER (PARTITION BY pool ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volume_ma7,
       avg(volume_usd) OVER (PARTITION BY pool ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volume_ma30,
       CASE WHEN lag(volume_usd) OVER (PARTITION BY pool ORDER BY date) = 0 THEN NULL
            ELSE volume_usd / lag(volume_usd) OVER (PARTITION BY pool ORDER BY date) - 1 END AS volume_growth
FROM pv"""

SWAPS = f"""WITH {DIMS},
sw AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM pool_swaps),
fe AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM pool_events WHERE kind = 'fee'),
s AS (
  SELECT sw.transaction_hash, sw.log_index, {dt('sw.timestamp_')} AS date, p.pool, p.address AS pa,
         {addr('sw.to_address')} AS "user",
         CAST({scale('sw.amount0_in', 'coalesce(p.decimals0, 18)')} AS DOUBLE) * p.rate0 AS a0i,
         CAST({scale('sw.amount0_out', 'coalesce(p.decimals0, 18)')} AS DOUBLE) * p.rate0 AS a0o,
         CAST({scale('sw.amount1_in', 'coalesce(p.decimals1, 18)')} AS DOUBLE) * p.rate1 AS a1i,
         CAST({scale('sw.amount1_out', 'coalesce(p.decimals1, 18)')} AS DOUBLE) * p.rate1 AS a1o,
         p.symbol0, p.symbol1, p.pegged0 AND y0.token_type = 'stablecoin' AS peg0,
         p.pegged1 AND y1.token_type = 'stablecoin' AS peg1,
         row_number() OVER (PARTITION BY sw.transaction_hash, p.address ORDER BY sw.log_index) AS ord
  FROM sw JOIN pools p ON p.address = {addr('sw.pool')}
  LEFT JOIN symbols y0 ON y0.lookup_symbol = p.token0 LEFT JOIN symbols y1 ON y1.lookup_symbol = p.token1
),
f AS (
  SELECT fe.transaction_hash, p.address AS pa,
         coalesce(CAST({scale('fe.amount0', 'coalesce(p.decimals0, 18)')} AS DOUBLE) * p.rate0, 0)
         + coalesce(CAST({scale('fe.amount1', 'coalesce(p.decimals1, 18)')} AS DOUBLE) * p.rate1, 0) AS fees_usd,
         row_number() OVER (PARTITION BY fe.transaction_hash, p.address ORDER BY fe.log_index) AS ord
  FROM fe JOIN pools p ON p.address = {addr('fe.pool')}
),
rows AS (
  SELECT s.transaction_hash, s.log_index, s.date, s.pool, s."user",
         CASE WHEN peg0 THEN a0i WHEN peg1 THEN a1i
              WHEN symbol0 IN ('USDC', 'USDT') AND symbol1 NOT IN ('USDC', 'USDT') THEN a0i
              WHEN symbol1 IN ('USDC', 'USDT') AND symbol0 NOT IN ('USDC', 'USDT') THEN a1i
              WHEN symbol0 = 'BTC' AND symbol1 IN ('stBTC', 'rstBTC', 'XBTC') THEN a0i
              WHEN symbol1 = 'BTC' AND symbol0 IN ('stBTC', 'rstBTC', 'XBTC') THEN a1i
              ELSE greatest(a0i, a1i) END AS volume_usd,
         coalesce(a0i, 0) + coalesce(a1i, 0) AS inflow_usd, coalesce(a0o, 0) + coalesce(a1o, 0) AS outflow_usd,
         f.fees_usd
  FROM s LEFT JOIN f ON f.transaction_hash = s.transaction_hash AND f.pa = s.pa AND f.ord = s.ord
),
r0 AS (SELECT *, coalesce(volume_usd, 0.0) AS v, coalesce(fees_usd, 0.0) AS fz FROM rows)"""

SWAP_WITH_FEES_SQL = SWAPS + """
SELECT transaction_hash, log_index, date, pool, "user", volume_usd, inflow_usd, outflow_usd, fees_usd FROM rows"""

SWAP_POOL_METRICS_SQL = SWAPS + """
SELECT pool, sum(v) AS volume_usd, sum(fz) AS fees_usd, count(*) AS swaps, count(DISTINCT "user") AS users,
       sum(v) / count(*) AS avg_size,
       CAST(row_number() OVER (ORDER BY sum(v) DESC, pool) AS INTEGER) AS rank
FROM r0 GROUP BY pool"""

SWAP_POOL_DAILY_SQL = SWAPS + """
SELECT date, pool, sum(v) AS volume_usd, sum(fz) AS fees_usd, count(*) AS swaps, count(DISTINCT "user") AS users
FROM r0 GROUP BY date, pool"""

SWAPS_REFRESH_SQL = SWAPS + """
SELECT pool, date, sum(v) AS volume_usd, sum(fz) AS fees_usd, count(*) AS swaps, count(DISTINCT "user") AS users
FROM r0 GROUP BY date, pool"""

SWAP_DAILY_SQL = SWAPS + """,
d AS (SELECT date, sum(v) AS volume_usd, sum(fz) AS fees_usd, count(*) AS swaps, count(DISTINCT "user") AS users
      FROM r0 GROUP BY date)
SELECT date, volume_usd, fees_usd, swaps, users,
       sum(volume_usd) OVER wc AS cumulative_volume, sum(fees_usd) OVER wc AS cumulative_fees,
       avg(volume_usd) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volume_ma7,
       avg(volume_usd) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volume_ma30
FROM d WINDOW wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SWAP_SUMMARY_SQL = SWAPS + """,
t AS (SELECT sum(v) AS total_volume, sum(fz) AS total_fees, count(*) AS swaps, count(DISTINCT "user") AS users,
             count(DISTINCT pool) AS pools, avg(v) AS avg_size, quantile_cont(v, 0.5) AS median_size FROM r0),
d AS (SELECT date, sum(v) AS volume_usd, count(*) AS swaps, count(DISTINCT "user") AS users FROM r0 GROUP BY date),
e AS (SELECT *, row_number() OVER (ORDER BY date DESC NULLS LAST) AS k FROM d),
x AS (SELECT avg(volume_usd) AS avg_daily_volume, max(volume_usd) AS peak_daily_volume, count(*) AS active_days,
             sum(volume_usd) FILTER (WHERE k <= 7) AS volume_last7, sum(swaps) FILTER (WHERE k <= 7) AS swaps_last7,
             sum(users) FILTER (WHERE k <= 7) AS users_last7 FROM e)
SELECT total_volume, total_fees, swaps, users, pools, avg_size, median_size, avg_daily_volume, peak_daily_volume,
       active_days, volume_last7, CAST(swaps_last7 AS BIGINT) AS swaps_last7, CAST(users_last7 AS BIGINT) AS users_last7
FROM t, x"""

POOL_PROTOCOL_FEES_SQL = STATS + """,
pf AS (SELECT pool, date, coalesce(sum(total_usd), 0.0) AS t FROM stats WHERE kind = 'fees' GROUP BY pool, date),
d AS (SELECT date, sum(t) AS total_fees_usd, count(*) AS pools FROM pf GROUP BY date)
SELECT date, total_fees_usd, pools,
       avg(total_fees_usd) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS fees_ma7,
       avg(total_fees_usd) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS fees_ma30,
       CASE WHEN lag(total_fees_usd) OVER (ORDER BY date) <> 0
            THEN total_fees_usd / lag(total_fees_usd) OVER (ORDER BY date) - 1 END AS fees_growth
FROM d"""

POOL_PROTOCOL_VOLUME_SQL = VOLUME_DAYS + """,
d AS (SELECT date, sum(volume_usd) AS volume_usd, sum(amount0_usd) AS amount0_usd, sum(amount1_usd) AS amount1_usd,
             count(*) AS active_pools FROM pv GROUP BY date)
SELECT date, volume_usd, amount0_usd, amount1_usd, active_pools,
       CASE WHEN amount1_usd = 0 THEN 'Infinity'::DOUBLE ELSE amount0_usd / amount1_usd END AS leg_ratio,
       avg(volume_usd) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volume_ma7,
       avg(volume_usd) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volume_ma30,
       CASE WHEN lag(volume_usd) OVER (ORDER BY date) = 0 THEN NULL
            ELSE volume_usd / lag(volume_usd) OVER (ORDER BY date) - 1 END AS volume_growth,
       volume_usd / active_pools AS volume_per_pool
FROM d"""

POOL_PROTOCOL_TVL_SQL = POOL_DAYS + """,
d AS (SELECT date, sum(deposits_usd) AS protocol_deposits_usd, sum(withdrawals_usd) AS protocol_withdrawals_usd,
             sum(net_flow_usd) AS protocol_net_flow_usd, sum(tvl_usd) AS protocol_tvl, count(*) AS active_pools,
             sum(users) AS users FROM t GROUP BY date)
SELECT date, protocol_deposits_usd, protocol_withdrawals_usd, protocol_net_flow_usd, protocol_tvl,
       sum(protocol_net_flow_usd) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS protocol_tvl_carried,
       active_pools,
       CASE WHEN protocol_withdrawals_usd = 0 THEN 'Infinity'::DOUBLE
            ELSE protocol_deposits_usd / protocol_withdrawals_usd END AS flow_ratio,
       protocol_tvl - lag(protocol_tvl) OVER (ORDER BY date) AS tvl_change,
       CASE WHEN lag(protocol_tvl) OVER (ORDER BY date) = 0 THEN NULL
            ELSE (protocol_tvl - lag(protocol_tvl) OVER (ORDER BY date)) / lag(protocol_tvl) OVER (ORDER BY date) * 100
       END AS tvl_pct_change,
       avg(protocol_tvl) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS tvl_ma7,
       CAST(users AS BIGINT) AS users
FROM d"""

SWAP_STAGING_SQL = SWAPS + f""",
ff AS (
  SELECT fe.transaction_hash, fe.log_index, {dt('fe.timestamp_')} AS date, p.pool, p.token0, p.token1,
         CAST({scale('fe.amount0', 'coalesce(p.decimals0, 18)')} AS DOUBLE) * p.rate0 AS amount0_usd,
         CAST({scale('fe.amount1', 'coalesce(p.decimals1, 18)')} AS DOUBLE) * p.rate1 AS amount1_usd
  FROM fe JOIN pools p ON p.address = {addr('fe.pool')}
)
SELECT 'swap' AS source, s.transaction_hash, s.log_index, s.date, s.pool, p.token0, p.token1,
       a0i AS amount0_in_usd, a0o AS amount0_out_usd, a1i AS amount1_in_usd, a1o AS amount1_out_usd,
       CAST(NULL AS DOUBLE) AS amount0_usd, CAST(NULL AS DOUBLE) AS amount1_usd
FROM s JOIN pools p ON p.address = s.pa
UNION ALL
SELECT 'fee', transaction_hash, log_index, date, pool, token0, token1, NULL, NULL, NULL, NULL, amount0_usd, amount1_usd
FROM ff"""

POOL_VOLUME_INCREMENTS_SQL = VOLUME_DAYS + """
SELECT pool, date, total_usd, total_usd - lag(total_usd, 1, 0) OVER (PARTITION BY pool ORDER BY date) AS increment
FROM pv"""

POOL_VOLUME_SIGNALS_SQL = VOLUME_DAYS + """,
d AS (SELECT pool, date, amount0_usd AS volume0_usd, amount1_usd AS volume1_usd, total_usd FROM pv),
q AS (SELECT pool, quantile_cont(total_usd, 0.9) AS p90 FROM d GROUP BY pool)
SELECT d.pool, date, volume0_usd, volume1_usd, total_usd,
       avg(volume0_usd) OVER w7 AS volume0_usd_ma7, avg(volume1_usd) OVER w7 AS volume1_usd_ma7,
       avg(total_usd) OVER w7 AS total_usd_ma7,
       avg(volume0_usd) OVER w30 AS volume0_usd_ma30, avg(volume1_usd) OVER w30 AS volume1_usd_ma30,
       avg(total_usd) OVER w30 AS total_usd_ma30,
       CASE WHEN lag(volume0_usd, 7) OVER o = 0 THEN NULL ELSE volume0_usd / lag(volume0_usd, 7) OVER o - 1 END
         AS volume0_usd_change7,
       CASE WHEN lag(volume1_usd, 7) OVER o = 0 THEN NULL ELSE volume1_usd / lag(volume1_usd, 7) OVER o - 1 END
         AS volume1_usd_change7,
       CASE WHEN lag(total_usd, 7) OVER o = 0 THEN NULL ELSE total_usd / lag(total_usd, 7) OVER o - 1 END
         AS total_usd_change7,
       coalesce(total_usd > p90, false) AS high_volume
FROM d JOIN q USING (pool)
WINDOW o AS (PARTITION BY d.pool ORDER BY date),
       w7 AS (PARTITION BY d.pool ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY d.pool ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""


def _rank(c: str) -> str:
    """Average-tie rank of ``c`` over its non-null count; null stays null."""
    return (f"CASE WHEN {c} IS NOT NULL THEN (rank() OVER (ORDER BY {c} ASC NULLS LAST)"
            f" + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0) / count({c}) OVER () END")


EFFICIENCY = LIQ + ",\n" + VOLUME_DAYS[len(f"WITH {DIMS},\n"):] + f""",
a AS (SELECT max(date) AS as_of FROM stats),
rv AS (SELECT pv.* FROM pv, a WHERE date >= CAST(as_of - INTERVAL 7 DAY AS DATE) AND date <= as_of),
fd AS (SELECT pool, date, coalesce(sum(total_usd), 0.0) AS t FROM stats WHERE kind = 'fees' GROUP BY pool, date),
rf AS (SELECT fd.* FROM fd, a WHERE date >= CAST(as_of - INTERVAL 7 DAY AS DATE) AND date <= as_of),
snap AS (
  SELECT pool, CASE WHEN bool_and(rate0 IS NOT NULL AND rate1 IS NOT NULL)
                    THEN sum(CASE WHEN type = 'deposit' THEN value_usd ELSE -value_usd END) END AS tvl_usd
  FROM liq2 GROUP BY pool
),
ej AS (
  SELECT snap.pool, tvl_usd, avg_volume_usd, avg_fees_usd,
         CASE WHEN tvl_usd = 0 THEN NULL ELSE avg_volume_usd / tvl_usd END AS ratio,
         CASE WHEN tvl_usd = 0 THEN NULL ELSE avg_fees_usd * 365 / tvl_usd * 100 END AS fee_apr
  FROM snap LEFT JOIN (SELECT pool, avg(volume_usd) AS avg_volume_usd FROM rv GROUP BY pool) USING (pool)
  LEFT JOIN (SELECT pool, avg(t) AS avg_fees_usd FROM rf GROUP BY pool) USING (pool)
),
ek AS (SELECT *, ratio * 365 AS capital_efficiency FROM ej),
eff AS (
  SELECT pool, tvl_usd, avg_volume_usd, avg_fees_usd, ratio, capital_efficiency, fee_apr,
         100 * (0.4 * {_rank('capital_efficiency')} + 0.3 * {_rank('fee_apr')} + 0.3 * {_rank('ratio')}) AS score
  FROM ek
)"""

POOL_EFFICIENCY_SQL = EFFICIENCY + """
SELECT * FROM eff"""

POOL_SUMMARY_SQL = EFFICIENCY + """
SELECT (SELECT sum(tvl_usd) FROM eff) AS total_tvl, (SELECT coalesce(sum(volume_usd), 0.0) FROM rv) AS volume_7d,
       (SELECT coalesce(sum(t), 0.0) FROM rf) AS fees_7d,
       (SELECT count(*) FILTER (WHERE tvl_usd > 0) FROM eff) AS pools_with_tvl,
       (SELECT avg(fee_apr) FROM eff) AS avg_fee_apr, (SELECT avg(score) FROM eff) AS avg_score"""
