"""Reference SQL (DuckDB) for the peg, transfer and staking marts; see ``sql_common``."""

from flowmart.plans.sql_common import DIMS, addr, dt, scale, signed, ts

PRICES_SQL = f"""WITH {DIMS},
dp AS (
  SELECT address, pool, decimals0, decimals1, CASE WHEN pegged0 AND y0.token_type = 'stablecoin' AND symbol1 IN ('USDC', 'USDT', 'DAI') THEN 0 ELSE 1 END AS peg_leg
  FROM pools p LEFT JOIN symbols y0 ON y0.lookup_symbol = p.token0 LEFT JOIN symbols y1 ON y1.lookup_symbol = p.token1
  WHERE (p.pegged0 AND y0.token_type = 'stablecoin' AND p.symbol1 IN ('USDC', 'USDT', 'DAI'))
     OR (p.pegged1 AND y1.token_type = 'stablecoin' AND p.symbol0 IN ('USDC', 'USDT', 'DAI'))
),
r AS (
  SELECT DISTINCT ON (s.transaction_hash, s.log_index) s.transaction_hash, s.log_index, s.block_number, dp.pool,
         {ts('s.timestamp_')} AS ts,
         CAST({scale('s.reserve0', 'coalesce(dp.decimals0, 18)')} AS DOUBLE) AS r0,
         CAST({scale('s.reserve1', 'coalesce(dp.decimals1, 18)')} AS DOUBLE) AS r1, dp.peg_leg
  FROM reserve_syncs s JOIN dp ON dp.address = {addr('s.pool')}
),
px AS (
  SELECT transaction_hash, log_index, block_number, pool, ts,
         CASE WHEN peg_leg = 0 THEN r0 ELSE r1 END AS pegged_reserve, CASE WHEN peg_leg = 0 THEN r1 ELSE r0 END AS other
  FROM r
),
px2 AS (
  SELECT transaction_hash, log_index, block_number, pool, ts, other / pegged_reserve AS price,
         (other / pegged_reserve - 1) * 100 AS deviation, pegged_reserve
  FROM px WHERE pegged_reserve > 0 AND other > 0
)"""

PRICE_FROM_RESERVES_SQL = PRICES_SQL + """
SELECT transaction_hash, log_index, pool, ts, price, deviation, pegged_reserve FROM px2"""

PEG_WEIGHTED_PRICE_SQL = PRICES_SQL + """,
w AS (SELECT CASE WHEN sum(pegged_reserve) > 0 THEN sum(price * pegged_reserve) / sum(pegged_reserve) ELSE avg(price) END AS wp,
             count(*) AS n FROM px2)
SELECT wp AS weighted_price, (wp - 1) * 100 AS deviation_pct,
       CASE WHEN abs((wp - 1) * 100) < 0.5 THEN 'HEALTHY' WHEN abs((wp - 1) * 100) < 1 THEN 'GOOD'
            WHEN abs((wp - 1) * 100) < 2 THEN 'WARNING' WHEN abs((wp - 1) * 100) < 5 THEN 'CONCERN' ELSE 'CRITICAL' END AS status,
       n AS observations
FROM w"""

PEG_REPORT_SQL = PRICES_SQL + """,
a AS (SELECT arg_max(price, (ts, block_number, log_index)) AS last_price, avg(price) AS mean_price, min(price) AS min_price,
             max(price) AS max_price, stddev_samp(price) AS volatility, count(*) AS samples,
             count(*) FILTER (WHERE abs(price - 1) > 0.02) AS off_peg FROM px2)
SELECT *, CASE WHEN abs(last_price - 1) < 0.01 AND volatility < 0.005 THEN 'EXCELLENT'
               WHEN abs(last_price - 1) < 0.02 AND volatility < 0.01 THEN 'GOOD'
               WHEN abs(last_price - 1) < 0.05 AND volatility < 0.02 THEN 'WARNING' ELSE 'CRITICAL' END AS status
FROM a"""

PEG_DEVIATION_HISTOGRAM_SQL = PRICES_SQL + """,
b AS (SELECT min(deviation) AS lo, max(deviation) AS hi FROM px2),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i)),
x AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor((deviation - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) + 1, 30) END AS bin
      FROM px2, b)
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 30 AS lo,
       CASE WHEN bins.bin = 30 THEN b.hi ELSE b.lo + bins.bin * (b.hi - b.lo) / 30 END AS hi,
       (SELECT count(*) FROM x WHERE x.bin = bins.bin) AS count
FROM bins, b"""

TRANSFERS_SQL = f"""WITH {DIMS},
tr AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM token_transfers),
st AS (
  SELECT tr.transaction_hash, tr.log_index, tr.block_number, {ts('tr.timestamp_')} AS ts, {dt('tr.timestamp_')} AS date,
         {addr('tr.from_address')} AS f, {addr('tr.to_address')} AS t, k.token_type, k.pegged,
         coalesce(k.symbol, {addr('tr.token')}) AS symbol,
         {scale('tr.value', 'coalesce(k.decimals, 18)')} AS amount
  FROM tr LEFT JOIN tokens k ON k.address = {addr('tr.token')}
)"""

ZERO = "'0x0000000000000000000000000000000000000000'"

VAULT_SUMMARY_SQL = TRANSFERS_SQL + f""",
v AS (SELECT *, CASE WHEN t = {ZERO} THEN 'withdrawal' WHEN f = {ZERO} THEN 'deposit' ELSE 'transfer' END AS kind
      FROM st WHERE token_type = 'vault_share')
SELECT coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'deposit'), 0)::DECIMAL(38,18) AS deposit_amount,
       count(*) FILTER (WHERE kind = 'deposit') AS deposit_count,
       count(DISTINCT t) FILTER (WHERE kind = 'deposit') AS depositors,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'withdrawal'), 0)::DECIMAL(38,18) AS withdrawal_amount,
       count(*) FILTER (WHERE kind = 'withdrawal') AS withdrawal_count,
       count(DISTINCT f) FILTER (WHERE kind = 'withdrawal') AS withdrawers,
       (coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'deposit'), 0)
        - coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'withdrawal'), 0))::DECIMAL(38,18) AS tvl
FROM v"""

VAULTS_REFRESH_SQL = TRANSFERS_SQL + f""",
v AS (SELECT *, CASE WHEN t = {ZERO} THEN 'withdrawal' WHEN f = {ZERO} THEN 'deposit' ELSE 'transfer' END AS kind
      FROM st WHERE token_type = 'vault_share'),
d AS (
  SELECT date, sum(coalesce(amount, 0))::DECIMAL(38,18) AS volume,
         count(*) FILTER (WHERE kind = 'deposit') AS deposit_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'deposit'), 0)::DECIMAL(38,18) AS deposit_amount,
         count(*) FILTER (WHERE kind = 'withdrawal') AS withdrawal_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE kind = 'withdrawal'), 0)::DECIMAL(38,18) AS withdrawal_amount,
         count(DISTINCT t) AS receivers
  FROM v GROUP BY date
)
SELECT date, volume, deposit_count, deposit_amount, withdrawal_count, withdrawal_amount,
       (deposit_amount - withdrawal_amount)::DECIMAL(38,18) AS net_flow,
       sum(deposit_amount - withdrawal_amount) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,18) AS tvl,
       receivers
FROM d"""

SUPPLY_DAILY_SQL = TRANSFERS_SQL + f""",
p AS (SELECT * FROM st WHERE pegged AND token_type = 'stablecoin'),
d AS (
  SELECT date,
         count(*) FILTER (WHERE f = {ZERO}) AS mint_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE f = {ZERO}), 0)::DECIMAL(38,18) AS mint_amount,
         count(*) FILTER (WHERE t = {ZERO}) AS burn_count,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE t = {ZERO}), 0)::DECIMAL(38,18) AS burn_amount,
         count(DISTINCT t) FILTER (WHERE f = {ZERO}) AS minters,
         count(DISTINCT f) FILTER (WHERE t = {ZERO}) AS burners
  FROM p WHERE f = {ZERO} OR t = {ZERO} GROUP BY date
)
SELECT date, mint_count, mint_amount, burn_count, burn_amount, minters, burners,
       avg(CAST(mint_amount AS DOUBLE)) OVER w7 AS mint_amount_ma7, avg(CAST(burn_amount AS DOUBLE)) OVER w7 AS burn_amount_ma7,
       sum(mint_amount) OVER wc::DECIMAL(38,18) AS cumulative_minted, sum(burn_amount) OVER wc::DECIMAL(38,18) AS cumulative_burned,
       (sum(mint_amount) OVER wc - sum(burn_amount) OVER wc)::DECIMAL(38,18) AS net_supply
FROM d WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
              wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RECENT_TRANSFER_VOLUME_SQL = TRANSFERS_SQL + """,
l AS (SELECT * FROM st WHERE pegged AND token_type = 'stablecoin'
      ORDER BY ts DESC, block_number DESC, log_index DESC, transaction_hash DESC LIMIT 100)
SELECT count(*) AS transfers, coalesce(sum(coalesce(amount, 0)), 0)::DECIMAL(38,18) AS volume FROM l"""

STAKE_STAGING_SQL = f"""WITH {DIMS}
SELECT s.stake_id, {addr('s.staker.id')} AS staker, CAST(make_timestamp(s.initialized_at * 1000000) AS DATE) AS start_date,
       CASE WHEN s.unlock_at <> 0 AND NOT coalesce(s.is_permanent, false) THEN CAST(make_timestamp(s.unlock_at * 1000000) AS DATE) END AS unlock_date,
       CAST(make_timestamp(s.withdrawn_at * 1000000) AS DATE) AS withdrawn_date,
       CAST(coalesce(s.lock_duration, 0) AS BIGINT) AS lock_seconds,
       CAST(coalesce(s.selected_lock_duration, 0) AS BIGINT) AS selected_seconds,
       CAST(floor(coalesce(s.lock_duration, 0) / 86400) AS BIGINT) AS lock_days,
       coalesce(k.symbol, {addr('s.token')}) AS symbol,
       {scale('s.amount', 'coalesce(k.decimals, 18)')} AS amount,
       {scale('s.total_earned', 'coalesce(k.decimals, 18)')} AS total_earned,
       {scale('s.withdrawn_amount', 'coalesce(k.decimals, 18)')} AS withdrawn_amount,
       s.is_permanent, s.is_withdrawn
FROM stakes s LEFT JOIN tokens k ON k.address = {addr('s.token')}
WHERE s.initialized_at IS NOT NULL"""

STAKE_EPOCH_SUMMARY_SQL = f"""WITH {DIMS},
s AS (
  SELECT {addr('s.staker.id')} AS staker, CAST(make_timestamp(s.initialized_at * 1000000) AS DATE) AS start_date,
         coalesce(k.symbol, {addr('s.token')}) AS symbol, s.is_permanent,
         {scale('s.amount', 'coalesce(k.decimals, 18)')} AS amount,
         {scale('s.total_earned', 'coalesce(k.decimals, 18)')} AS earned
  FROM stakes s LEFT JOIN tokens k ON k.address = {addr('s.token')} WHERE s.initialized_at IS NOT NULL
),
a AS (SELECT max(start_date) AS as_of FROM s),
e AS (SELECT s.*, CAST(floor((start_date - DATE '2025-12-11') / 7) AS BIGINT) AS epoch,
             CAST(floor((a.as_of - DATE '2025-12-11') / 7) AS BIGINT) AS cur
      FROM s, a WHERE start_date <= a.as_of)
SELECT epoch, symbol, CAST(DATE '2025-12-11' + CAST(epoch * 7 AS INTEGER) AS DATE) AS epoch_start,
       CAST(DATE '2025-12-11' + CAST(epoch * 7 + 6 AS INTEGER) AS DATE) AS epoch_end,
       count(*) AS stakes, count(DISTINCT staker) AS stakers, count(*) FILTER (WHERE coalesce(is_permanent, false)) AS permanent,
       coalesce(sum(amount), 0)::DECIMAL(38,18) AS staked, coalesce(sum(earned), 0)::DECIMAL(38,18) AS earned,
       epoch = any_value(cur) AS is_current, epoch = any_value(cur) - 1 AS is_last_complete
FROM e GROUP BY epoch, symbol"""

PARTNER_WITHDRAWALS_SQL = TRANSFERS_SQL + f""",
pc AS (SELECT f, count(*) AS n FROM st WHERE f <> {ZERO} GROUP BY f),
partner AS (SELECT f FROM pc ORDER BY n DESC, f DESC LIMIT 1)
SELECT transaction_hash, log_index, date, t AS recipient, symbol, amount FROM st WHERE f = (SELECT f FROM partner)"""

SUPPLY_SNAPSHOT_SQL = f"""WITH {DIMS},
tr AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM token_transfers),
st AS (
  SELECT {addr('tr.token')} AS address, coalesce(k.symbol, {addr('tr.token')}) AS symbol, k.token_type, k.decimals,
         {ts('tr.timestamp_')} AS ts, {addr('tr.from_address')} AS f, {addr('tr.to_address')} AS t,
         {scale('tr.value', 'coalesce(k.decimals, 18)')} AS amount
  FROM tr LEFT JOIN tokens k ON k.address = {addr('tr.token')}
),
legs AS (SELECT address, t AS wallet, coalesce(amount, 0) AS delta FROM st
         UNION ALL SELECT address, f, -coalesce(amount, 0) FROM st),
bal AS (SELECT address, wallet, sum(delta) AS b FROM legs WHERE wallet <> {ZERO} GROUP BY address, wallet),
h AS (SELECT address, count(*) FILTER (WHERE b > 0) AS holders FROM bal GROUP BY address),
fa AS (
  SELECT address, max(symbol) AS symbol, max(token_type) AS token_type, max(decimals) AS decimals,
         count(*) AS transfers,
         coalesce(sum(CASE WHEN f = {ZERO} THEN coalesce(amount, 0) END), 0) AS minted,
         coalesce(sum(CASE WHEN t = {ZERO} THEN coalesce(amount, 0) END), 0) AS burned,
         count(DISTINCT f) AS senders, count(DISTINCT t) AS receivers, max(ts) AS as_of
  FROM st GROUP BY address
)
SELECT fa.address AS token, symbol, token_type, decimals, transfers, minted, burned, minted - burned AS supply,
       coalesce(holders, 0) AS holders, senders, receivers, as_of
FROM fa LEFT JOIN h USING (address)"""

PEG_HISTORY_SQL = PRICES_SQL + """,
pc AS (SELECT pool, count(*) AS n FROM px2 GROUP BY pool),
chosen AS (SELECT pool FROM pc ORDER BY n DESC, pool DESC LIMIT 1),
h AS (SELECT * FROM px2 WHERE pool = (SELECT pool FROM chosen)),
an AS (SELECT max(ts) AS as_of FROM h)
SELECT transaction_hash, log_index, ts, price, deviation,
       CASE WHEN count(price) OVER w = 10 THEN stddev_samp(price) OVER w * 100 END AS volatility
FROM h, an WHERE ts > as_of - INTERVAL 720 HOUR AND ts <= as_of
WINDOW w AS (ORDER BY ts, block_number, log_index ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

PRICE_FROM_SWAPS_SQL = PRICES_SQL + f""",
sw AS (
  SELECT DISTINCT ON (transaction_hash, log_index) transaction_hash, log_index, {ts('timestamp_')} AS ts,
         {addr('pool')} AS pa, amount0_in, amount0_out, amount1_in, amount1_out
  FROM pool_swaps
),
an AS (SELECT max(ts) AS as_of FROM sw),
sj AS (
  SELECT sw.transaction_hash, sw.log_index, dp.pool, sw.ts, dp.peg_leg,
         CAST({scale('amount0_in', 'coalesce(dp.decimals0, 18)')} AS DOUBLE) AS a0i,
         CAST({scale('amount0_out', 'coalesce(dp.decimals0, 18)')} AS DOUBLE) AS a0o,
         CAST({scale('amount1_in', 'coalesce(dp.decimals1, 18)')} AS DOUBLE) AS a1i,
         CAST({scale('amount1_out', 'coalesce(dp.decimals1, 18)')} AS DOUBLE) AS a1o
  FROM sw JOIN dp ON dp.address = sw.pa, an
  WHERE sw.ts > as_of - INTERVAL 720 HOUR AND sw.ts <= as_of
),
legs AS (
  SELECT transaction_hash, log_index, pool, ts,
         CASE WHEN peg_leg = 0 THEN a0i ELSE a1i END AS p_in, CASE WHEN peg_leg = 0 THEN a0o ELSE a1o END AS p_out,
         CASE WHEN peg_leg = 0 THEN a1i ELSE a0i END AS o_in, CASE WHEN peg_leg = 0 THEN a1o ELSE a0o END AS o_out
  FROM sj
),
pr AS (
  SELECT transaction_hash, log_index, pool, ts,
         CASE WHEN o_out > 0 AND p_in > 0 THEN o_out / p_in WHEN o_in > 0 AND p_out > 0 THEN o_in / p_out END AS price
  FROM legs
)
SELECT transaction_hash, log_index, pool, ts, price, (price - 1) * 100 AS deviation FROM pr WHERE price IS NOT NULL"""

PEG_REFRESH_SQL = PRICES_SQL + """,
w AS (SELECT CASE WHEN sum(pegged_reserve) > 0 THEN sum(price * pegged_reserve) / sum(pegged_reserve) ELSE avg(price) END AS wp,
             count(*) AS n FROM px2)
SELECT wp AS weighted_price, (wp - 1) * 100 AS deviation_pct,
       CASE WHEN abs((wp - 1) * 100) < 0.5 THEN 'HEALTHY' WHEN abs((wp - 1) * 100) < 1 THEN 'GOOD'
            WHEN abs((wp - 1) * 100) < 2 THEN 'WARNING' WHEN abs((wp - 1) * 100) < 5 THEN 'CONCERN' ELSE 'CRITICAL' END AS status,
       n AS samples
FROM w"""

STAKING_REFRESH_SQL = f"""WITH {DIMS},
st AS ({STAKE_STAGING_SQL[len(f"WITH {DIMS}"):].strip()}),
an AS (SELECT max(start_date) AS as_of FROM st),
per AS (SELECT * FROM (VALUES ('today'), ('7d'), ('all_time')) t(period)),
tg AS (
  SELECT per.period, st.*,
         CASE per.period WHEN 'today' THEN start_date = as_of
                         WHEN '7d' THEN start_date >= CAST(as_of - INTERVAL 7 DAY AS DATE)
                         ELSE start_date >= DATE '2025-12-18' END AS c,
         CASE per.period WHEN 'today' THEN start_date = as_of
                         WHEN '7d' THEN start_date >= CAST(as_of - INTERVAL 7 DAY AS DATE) ELSE true END AS sm
  FROM st, an, per WHERE start_date <= as_of
)
SELECT period, symbol AS token, count(*) FILTER (WHERE c) AS stakes, count(DISTINCT staker) FILTER (WHERE c) AS stakers,
       count(*) FILTER (WHERE c AND coalesce(is_permanent, false)) AS permanent,
       coalesce(sum(amount) FILTER (WHERE sm), 0) AS staked, coalesce(sum(total_earned) FILTER (WHERE sm), 0) AS earned
FROM tg GROUP BY period, symbol"""

MARKET_ITEMS_SQL = f"""WITH logs AS (
  SELECT DISTINCT ON (e.transaction_hash, e.log_index) e.kind, coalesce(i.item, 'unknown') AS item, e.transaction_hash, e.log_index,
         lower(e.wallet) AS wallet, coalesce({signed('e.amount', '18')}, 0) AS value
  FROM market_events e LEFT JOIN market_items i ON lower(i.item_key) = lower(e.item_key)
),
fees AS (SELECT transaction_hash, any_value(coalesce({signed('fee.value', '18')}, 0)) AS fee FROM tx_records
         WHERE source = 'explorer' GROUP BY transaction_hash),
gas AS (SELECT kind, item, sum(fee) AS gas_fees FROM (SELECT DISTINCT kind, item, transaction_hash FROM logs) LEFT JOIN fees USING (transaction_hash) GROUP BY kind, item)
SELECT kind, item, count(*) AS transactions, count(DISTINCT wallet) AS wallets, sum(value) AS amount, coalesce(any_value(gas_fees), 0) AS gas_fees,
       count(DISTINCT wallet) / (SELECT count(DISTINCT wallet) FROM logs) AS participation
FROM logs JOIN gas USING (kind, item) GROUP BY kind, item"""
