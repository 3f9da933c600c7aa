"""Reference SQL (DuckDB) for the bridge marts; see ``sql_common``."""

from flowmart.plans.sql_common import DIMS, addr, dt, scale, signed, trim, ts

STAGED = f"""WITH {DIMS},
ev AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM bridge_events),
b AS (
  SELECT ev.*, CASE entity WHEN 'AssetsLocked' THEN 'deposit' WHEN 'AssetsUnlocked' THEN 'withdrawal' END AS type,
         {addr('token')} AS address
  FROM ev
),
j AS (
  SELECT b.*, t.symbol AS tsymbol, t.token_type, t.usd_rate,
         {scale('b.amount', 'coalesce(t.decimals, 18)')} AS amount_dec
  FROM b LEFT JOIN tokens t USING (address) WHERE b.type IS NOT NULL
),
staged AS (
  SELECT transaction_hash, log_index, block_number, {ts('timestamp_')} AS ts, {dt('timestamp_')} AS date,
         type, coalesce(tsymbol, address) AS symbol, token_type, amount_dec AS amount,
         CAST(amount_dec AS DOUBLE) * usd_rate AS amount_usd,
         coalesce(CAST(amount_dec AS DOUBLE) * usd_rate, 0.0) AS usd,
         CASE WHEN type = 'deposit' THEN {addr('recipient')} END AS depositor,
         CASE WHEN type = 'withdrawal' THEN {addr('sender')} END AS withdrawer,
         CASE WHEN type = 'withdrawal' THEN {addr('recipient')} END AS withdraw_recipient,
         CASE WHEN type = 'withdrawal' THEN CASE {trim('chain')} WHEN '0' THEN 'ethereum' WHEN '1' THEN 'bitcoin' END END AS chain_name
  FROM j
),
daily AS (
  SELECT date,
         coalesce(sum(usd) FILTER (WHERE type = 'deposit'), 0.0) AS deposits_usd,
         coalesce(sum(usd) FILTER (WHERE type = 'withdrawal'), 0.0) AS withdrawals_usd,
         count(*) FILTER (WHERE type = 'deposit') AS deposit_count,
         count(*) FILTER (WHERE type = 'withdrawal') AS withdrawal_count,
         count(DISTINCT depositor) AS deposit_users,
         count(DISTINCT withdrawer) AS withdrawal_users
  FROM staged GROUP BY date
),
d2 AS (
  SELECT *, deposits_usd + withdrawals_usd AS volume_usd, deposits_usd - withdrawals_usd AS net_flow_usd,
         sum(deposits_usd - withdrawals_usd) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tvl_usd
  FROM daily
)"""

BRIDGE_STAGING_SQL = STAGED + """
SELECT transaction_hash, log_index, ts, date, type, symbol, amount, amount_usd, depositor, withdrawer,
       withdraw_recipient, chain_name FROM staged"""

BRIDGE_DAILY_OVERALL_SQL = STAGED + """
SELECT date, deposits_usd, withdrawals_usd, deposit_count, withdrawal_count, deposit_users, withdrawal_users,
       volume_usd, net_flow_usd,
       CASE WHEN withdrawals_usd = 0 THEN NULL ELSE deposits_usd / withdrawals_usd END AS flow_ratio,
       avg(deposits_usd) OVER w7 AS deposits_ma7, avg(withdrawals_usd) OVER w7 AS withdrawals_ma7,
       avg(volume_usd) OVER w7 AS volume_ma7, avg(net_flow_usd) OVER w7 AS net_flow_ma7,
       avg(deposits_usd) OVER w30 AS deposits_ma30, avg(withdrawals_usd) OVER w30 AS withdrawals_ma30,
       avg(volume_usd) OVER w30 AS volume_ma30, avg(net_flow_usd) OVER w30 AS net_flow_ma30,
       sum(deposits_usd) OVER wc AS cumulative_deposits, sum(withdrawals_usd) OVER wc AS cumulative_withdrawals,
       tvl_usd, tvl_usd - lag(tvl_usd) OVER (ORDER BY date) AS tvl_change,
       CASE WHEN lag(tvl_usd) OVER (ORDER BY date) = 0 THEN NULL
            ELSE (tvl_usd - lag(tvl_usd) OVER (ORDER BY date)) / lag(tvl_usd) OVER (ORDER BY date) * 100 END AS tvl_pct_change,
       volume_usd / (deposit_count + withdrawal_count) AS avg_size,
       stddev_samp(volume_usd) OVER w7 AS volume_std7
FROM d2
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BRIDGE_DAILY_TVL_SQL = STAGED + """
SELECT date, deposits_usd AS deposits, withdrawals_usd AS withdrawals, net_flow_usd AS net_flow, tvl_usd AS tvl,
       deposit_count, withdrawal_count, deposit_users AS deposit_wallets, withdrawal_users AS withdrawal_wallets,
       CASE WHEN withdrawal_count = 0 THEN 'Infinity'::DOUBLE ELSE deposit_count / withdrawal_count END AS count_ratio,
       tvl_usd - lag(tvl_usd) OVER o AS tvl_change,
       CASE WHEN lag(tvl_usd) OVER o = 0 THEN NULL ELSE tvl_usd / lag(tvl_usd) OVER o - 1 END AS tvl_pct_change,
       max(tvl_usd) OVER wc AS tvl_high,
       CASE WHEN max(tvl_usd) OVER wc = 0 THEN NULL ELSE (tvl_usd - max(tvl_usd) OVER wc) / max(tvl_usd) OVER wc END AS drawdown,
       CASE WHEN count(net_flow_usd) OVER w7 = 7 THEN avg(net_flow_usd) OVER w7 END AS net_flow_ma7,
       CASE WHEN count(net_flow_usd) OVER w30 = 30 THEN avg(net_flow_usd) OVER w30 END AS net_flow_ma30
FROM d2
WINDOW o AS (ORDER BY date),
       w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BRIDGE_LEDGER_SQL = STAGED + """
SELECT transaction_hash, log_index, ts, type,
       CASE WHEN type = 'deposit' THEN usd ELSE -usd END AS net_flow,
       CASE WHEN type = 'deposit' THEN usd ELSE 0.0 END AS deposit_usd,
       CASE WHEN type = 'withdrawal' THEN usd ELSE 0.0 END AS withdrawal_usd,
       usd AS volume,
       sum(CASE WHEN type = 'deposit' THEN usd ELSE -usd END)
         OVER (ORDER BY ts, block_number, log_index, transaction_hash ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tvl
FROM staged"""

BRIDGE_DAILY_BY_TOKEN_SQL = STAGED + """,
bt AS (
  SELECT date, symbol,
         coalesce(sum(usd) FILTER (WHERE type = 'deposit'), 0.0) AS deposits_usd,
         coalesce(sum(usd) FILTER (WHERE type = 'withdrawal'), 0.0) AS withdrawals_usd,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE type = 'deposit'), 0)::DECIMAL(38,18) AS deposits_native,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE type = 'withdrawal'), 0)::DECIMAL(38,18) AS withdrawals_native,
         count(*) FILTER (WHERE type = 'deposit') AS deposit_count,
         count(*) FILTER (WHERE type = 'withdrawal') AS withdrawal_count
  FROM staged GROUP BY date, symbol
)
SELECT date, symbol, deposits_usd, withdrawals_usd, deposits_native, withdrawals_native, deposit_count,
       withdrawal_count, deposits_usd - withdrawals_usd AS net_flow_usd,
       (deposits_native - withdrawals_native)::DECIMAL(38,18) AS net_flow_native,
       deposits_usd + withdrawals_usd AS volume_usd,
       sum(deposits_usd - withdrawals_usd) OVER w AS tvl_usd,
       sum(deposits_native - withdrawals_native) OVER w AS tvl_native
FROM bt
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BRIDGE_TOKEN_SUMMARY_SQL = STAGED + """,
per AS (
  SELECT symbol, coalesce(max(token_type), 'unknown') AS token_type,
         coalesce(sum(usd) FILTER (WHERE type = 'deposit'), 0.0) AS deposits_usd,
         coalesce(sum(usd) FILTER (WHERE type = 'withdrawal'), 0.0) AS withdrawals_usd,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE type = 'deposit'), 0)::DECIMAL(38,18) AS deposits_native,
         coalesce(sum(coalesce(amount, 0)) FILTER (WHERE type = 'withdrawal'), 0)::DECIMAL(38,18) AS withdrawals_native,
         count(*) FILTER (WHERE type = 'deposit') AS deposit_count,
         count(*) FILTER (WHERE type = 'withdrawal') AS withdrawal_count,
         count(DISTINCT coalesce(depositor, withdrawer)) AS users,
         min(date) AS first_date, max(date) AS last_date
  FROM staged GROUP BY symbol
)
SELECT symbol, token_type, deposits_usd, withdrawals_usd, deposits_native, withdrawals_native, deposit_count,
       withdrawal_count, users,
       CASE WHEN deposit_count = 0 THEN NULL ELSE deposits_usd / deposit_count END AS avg_deposit_usd,
       CASE WHEN withdrawal_count = 0 THEN NULL ELSE withdrawals_usd / withdrawal_count END AS avg_withdrawal_usd,
       first_date, last_date, CAST(last_date - first_date AS INTEGER) AS days_active,
       CASE WHEN sum(deposits_usd + withdrawals_usd) OVER () = 0 THEN NULL
            ELSE (deposits_usd + withdrawals_usd) / sum(deposits_usd + withdrawals_usd) OVER () * 100 END AS volume_share
FROM per"""

BRIDGE_TOP_TOKENS_SQL = STAGED + """
SELECT CAST(row_number() OVER (ORDER BY sum(usd) DESC, symbol) AS INTEGER) AS rank, symbol, sum(usd) AS volume_usd
FROM staged GROUP BY symbol ORDER BY rank LIMIT 5"""

BRIDGE_USER_SEGMENTS_SQL = STAGED + """,
roles AS (
  SELECT depositor AS wallet, usd FROM staged WHERE depositor IS NOT NULL
  UNION ALL SELECT withdrawer, usd FROM staged WHERE withdrawer IS NOT NULL
  UNION ALL SELECT withdraw_recipient, usd FROM staged WHERE withdraw_recipient IS NOT NULL
),
w AS (SELECT wallet, sum(usd) AS total FROM roles GROUP BY wallet),
seg AS (
  SELECT CASE WHEN total > 0 AND total <= 1000 THEN 'Retail' WHEN total > 1000 AND total <= 10000 THEN 'Mid'
              WHEN total > 10000 AND total <= 100000 THEN 'Large' WHEN total > 100000 THEN 'Whale' END AS segment, total
  FROM w
),
bands(segment) AS (VALUES ('Retail'), ('Mid'), ('Large'), ('Whale'))
SELECT b.segment, count(s.total) AS wallets, coalesce(sum(s.total), 0.0) AS total_usd
FROM bands b LEFT JOIN seg s USING (segment) GROUP BY b.segment"""

BRIDGE_PERIOD_COMPARISON_SQL = STAGED + """,
a AS (SELECT max(date) AS d FROM staged),
p(period, lo, hi, plo, phi) AS (
  SELECT '24h', d, d, d - 1, d - 1 FROM a
  UNION ALL SELECT '7d', d - 7, d, d - 14, d - 8 FROM a
  UNION ALL SELECT '30d', d - 30, d, d - 60, d - 31 FROM a
  UNION ALL SELECT 'all', DATE '1900-01-01', d, NULL, NULL FROM a
),
m(measure) AS (VALUES ('deposits'), ('withdrawals'), ('net')),
agg AS (
  SELECT p.period, m.measure,
    sum(CASE WHEN s.date BETWEEN p.lo AND p.hi THEN
        CASE m.measure WHEN 'deposits' THEN (s.type = 'deposit')::INT WHEN 'withdrawals' THEN (s.type = 'withdrawal')::INT
             ELSE CASE WHEN s.type = 'deposit' THEN 1 ELSE -1 END END ELSE 0 END) AS count,
    sum(CASE WHEN s.date BETWEEN p.lo AND p.hi THEN
        CASE m.measure WHEN 'deposits' THEN CASE WHEN s.type = 'deposit' THEN s.usd ELSE 0 END
             WHEN 'withdrawals' THEN CASE WHEN s.type = 'withdrawal' THEN s.usd ELSE 0 END
             ELSE CASE WHEN s.type = 'deposit' THEN s.usd ELSE -s.usd END END ELSE 0 END) AS usd,
    CASE WHEN p.plo IS NOT NULL THEN sum(CASE WHEN s.date BETWEEN p.plo AND p.phi THEN
        CASE m.measure WHEN 'deposits' THEN (s.type = 'deposit')::INT WHEN 'withdrawals' THEN (s.type = 'withdrawal')::INT
             ELSE CASE WHEN s.type = 'deposit' THEN 1 ELSE -1 END END ELSE 0 END) END AS prev_count,
    CASE WHEN p.plo IS NOT NULL THEN sum(CASE WHEN s.date BETWEEN p.plo AND p.phi THEN
        CASE m.measure WHEN 'deposits' THEN CASE WHEN s.type = 'deposit' THEN s.usd ELSE 0 END
             WHEN 'withdrawals' THEN CASE WHEN s.type = 'withdrawal' THEN s.usd ELSE 0 END
             ELSE CASE WHEN s.type = 'deposit' THEN s.usd ELSE -s.usd END END ELSE 0 END) END AS prev_usd
  FROM p CROSS JOIN m CROSS JOIN staged s GROUP BY p.period, m.measure, p.plo
)
SELECT period, measure, CAST(count AS BIGINT) AS count, CAST(usd AS DOUBLE) AS usd,
       CAST(prev_count AS BIGINT) AS prev_count, CAST(prev_usd AS DOUBLE) AS prev_usd,
       CASE WHEN prev_usd = 0 OR prev_usd IS NULL THEN NULL ELSE (usd - prev_usd) / abs(prev_usd) * 100 END AS pct_change_usd
FROM agg"""

BRIDGE_ACTIVE_USERS_SQL = STAGED + """,
a AS (SELECT max(date) AS d FROM staged),
w AS (SELECT coalesce(depositor, withdrawer) AS wallet, date FROM staged WHERE coalesce(depositor, withdrawer) IS NOT NULL),
p(period, lo, hi, plo, phi) AS (
  SELECT '24h', d, d, d - 1, d - 1 FROM a
  UNION ALL SELECT '7d', d - 7, d, d - 14, d - 8 FROM a
  UNION ALL SELECT '30d', d - 30, d, d - 60, d - 31 FROM a
)
SELECT period,
       count(DISTINCT CASE WHEN date BETWEEN lo AND hi THEN wallet END) AS active,
       count(DISTINCT CASE WHEN date BETWEEN plo AND phi THEN wallet END) AS prev_active,
       CASE WHEN count(DISTINCT CASE WHEN date BETWEEN plo AND phi THEN wallet END) = 0 THEN NULL
            ELSE (count(DISTINCT CASE WHEN date BETWEEN lo AND hi THEN wallet END)
                  - count(DISTINCT CASE WHEN date BETWEEN plo AND phi THEN wallet END)) * 100.0
                 / count(DISTINCT CASE WHEN date BETWEEN plo AND phi THEN wallet END) END AS pct_change
FROM p CROSS JOIN w GROUP BY period"""

BRIDGE_DAILY_FLOWS_SQL = STAGED + """
SELECT date, deposits_usd, withdrawals_usd, net_flow_usd, tvl_usd FROM d2"""

BRIDGE_REFRESH_SQL = STAGED + """
SELECT date, deposits_usd, withdrawals_usd, deposit_count, withdrawal_count, volume_usd, net_flow_usd, tvl_usd,
       deposit_users AS deposit_wallets, withdrawal_users AS withdrawal_wallets FROM d2"""

BRIDGE_DAILY_VOLUME_SQL = STAGED + """,
v AS (
  SELECT date, volume_usd AS volume,
         CASE WHEN count(volume_usd) OVER w7 = 7 THEN avg(volume_usd) OVER w7 END AS volume_ma7,
         CASE WHEN count(volume_usd) OVER w30 = 30 THEN avg(volume_usd) OVER w30 END AS volume_ma30
  FROM d2
  WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT date, volume, volume_ma7, volume_ma30,
       CASE WHEN lag(volume) OVER o <> 0 THEN volume / lag(volume) OVER o - 1 END AS volume_change,
       CASE WHEN lag(volume_ma7) OVER o <> 0 THEN volume_ma7 / lag(volume_ma7) OVER o - 1 END AS ma7_change,
       CASE WHEN lag(volume_ma30) OVER o <> 0 THEN volume_ma30 / lag(volume_ma30) OVER o - 1 END AS ma30_change,
       coalesce(volume > (SELECT quantile_cont(volume, 0.9) FROM v), false) AS is_significant_volume
FROM v WINDOW o AS (ORDER BY date)"""

BRIDGE_WEEKLY_SQL = STAGED + """,
wk AS (
  SELECT CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end,
         sum(deposits_usd) AS deposits_usd, sum(withdrawals_usd) AS withdrawals_usd, sum(volume_usd) AS volume_usd,
         sum(deposit_count + withdrawal_count) AS tx_count, arg_max(tvl_usd, date) AS tvl
  FROM d2 GROUP BY 1
),
spine AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM wk),
f AS (
  SELECT s.week_end, coalesce(deposits_usd, 0.0) AS deposits_usd, coalesce(withdrawals_usd, 0.0) AS withdrawals_usd,
         coalesce(volume_usd, 0.0) AS volume_usd, CAST(coalesce(tx_count, 0) AS BIGINT) AS tx_count,
         last_value(tvl IGNORE NULLS) OVER (ORDER BY s.week_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tvl_usd
  FROM spine s LEFT JOIN wk USING (week_end)
)
SELECT week_end, deposits_usd, withdrawals_usd, volume_usd, tx_count, tvl_usd,
       CASE WHEN lag(volume_usd) OVER o <> 0 THEN (volume_usd - lag(volume_usd) OVER o) / lag(volume_usd) OVER o * 100 END AS volume_change,
       CASE WHEN lag(tvl_usd) OVER o <> 0 THEN (tvl_usd - lag(tvl_usd) OVER o) / lag(tvl_usd) OVER o * 100 END AS tvl_change,
       volume_usd / 7 AS volume_per_day
FROM f WINDOW o AS (ORDER BY week_end)"""

BRIDGE_MONTHLY_SQL = STAGED + """,
mo AS (
  SELECT last_day(date) AS month_end, sum(deposits_usd) AS deposits_usd, sum(withdrawals_usd) AS withdrawals_usd,
         sum(volume_usd) AS volume_usd, sum(deposit_count + withdrawal_count) AS tx_count, arg_max(tvl_usd, date) AS tvl
  FROM d2 GROUP BY 1
),
spine AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                                      INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM mo),
f AS (
  SELECT s.month_end, coalesce(deposits_usd, 0.0) AS deposits_usd, coalesce(withdrawals_usd, 0.0) AS withdrawals_usd,
         coalesce(volume_usd, 0.0) AS volume_usd, CAST(coalesce(tx_count, 0) AS BIGINT) AS tx_count,
         last_value(tvl IGNORE NULLS) OVER (ORDER BY s.month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tvl_usd
  FROM spine s LEFT JOIN mo USING (month_end)
)
SELECT month_end, deposits_usd, withdrawals_usd, volume_usd, tx_count, tvl_usd,
       CASE WHEN lag(volume_usd) OVER o <> 0 THEN (volume_usd - lag(volume_usd) OVER o) / lag(volume_usd) OVER o * 100 END AS volume_change,
       CASE WHEN lag(tvl_usd) OVER o <> 0 THEN (tvl_usd - lag(tvl_usd) OVER o) / lag(tvl_usd) OVER o * 100 END AS tvl_change
FROM f WINDOW o AS (ORDER BY month_end)"""

BRIDGE_USER_METRICS_SQL = STAGED + """,
roles AS (
  SELECT depositor AS wallet, 'depositor' AS role, usd, date FROM staged WHERE depositor IS NOT NULL
  UNION ALL SELECT withdrawer, 'withdrawer', usd, date FROM staged WHERE withdrawer IS NOT NULL
  UNION ALL SELECT withdraw_recipient, 'withdraw_recipient', usd, date FROM staged WHERE withdraw_recipient IS NOT NULL
),
per AS (
  SELECT wallet, sum(usd) AS total_usd, count(*) AS tx_count, max(usd) AS max_usd, min(date) AS first_date,
         max(date) AS last_date FROM roles GROUP BY wallet
),
act AS (SELECT wallet, map_from_entries(list((role, n) ORDER BY role)) AS activity
        FROM (SELECT wallet, role, count(*) AS n FROM roles GROUP BY wallet, role) GROUP BY wallet),
a AS (SELECT max(date) AS d FROM staged)
SELECT p.wallet, total_usd, total_usd / tx_count AS avg_usd, tx_count, max_usd, first_date, last_date,
       CAST(last_date - first_date AS INTEGER) AS days_active, activity, last_date >= a.d - 30 AS active_30d,
       CASE WHEN total_usd > 0 AND total_usd <= 1000 THEN 'Retail' WHEN total_usd > 1000 AND total_usd <= 10000 THEN 'Mid'
            WHEN total_usd > 10000 AND total_usd <= 100000 THEN 'Large' WHEN total_usd > 100000 THEN 'Whale' END AS segment
FROM per p JOIN act USING (wallet) CROSS JOIN a"""

BRIDGE_TOKEN_USERS_SQL = STAGED + """,
dep AS (SELECT * FROM staged WHERE type = 'deposit'),
pu AS (SELECT symbol, depositor, sum(usd) AS t FROM dep WHERE depositor IS NOT NULL GROUP BY symbol, depositor),
st AS (SELECT symbol, count(*) AS users, avg(t) AS avg_user_usd, quantile_cont(t, 0.5) AS median_user_usd FROM pu GROUP BY symbol),
rk AS (SELECT symbol, usd, row_number() OVER (PARTITION BY symbol ORDER BY usd DESC, transaction_hash, log_index) AS rn FROM dep),
conc AS (SELECT symbol, CASE WHEN sum(usd) = 0 THEN NULL ELSE sum(usd) FILTER (WHERE rn <= 10) / sum(usd) * 100 END AS top10_share
         FROM rk GROUP BY symbol)
SELECT s.symbol, coalesce(st.users, 0) AS users, avg_user_usd, median_user_usd, top10_share
FROM (SELECT DISTINCT symbol FROM dep) s LEFT JOIN st USING (symbol) LEFT JOIN conc USING (symbol)"""

BRIDGE_SUMMARY_SQL = STAGED + """,
e AS (SELECT *, deposit_count + withdrawal_count AS tx, lag(tvl_usd, 7) OVER (ORDER BY date) AS l7,
             lag(tvl_usd, 30) OVER (ORDER BY date) AS l30 FROM d2),
a AS (SELECT max(date) AS as_of, min(date) AS first_date, max_by(tvl_usd, date) AS tvl, max(tvl_usd) AS tvl_high,
             max_by(l7, date) AS tl7, max_by(l30, date) AS tl30, sum(volume_usd) AS volume_all,
             sum(tx) AS tx_all FROM e),
p AS (
  SELECT min(date) FILTER (WHERE tvl_usd = tvl_high) AS tvl_high_date,
         coalesce(sum(volume_usd) FILTER (WHERE date = as_of), 0.0) AS volume_24h,
         coalesce(sum(volume_usd) FILTER (WHERE date >= CAST(as_of - INTERVAL 7 DAY AS DATE)), 0.0) AS volume_7d,
         coalesce(sum(volume_usd) FILTER (WHERE date >= CAST(as_of - INTERVAL 30 DAY AS DATE)), 0.0) AS volume_30d,
         coalesce(sum(tx) FILTER (WHERE date = as_of), 0) AS tx_24h,
         coalesce(sum(tx) FILTER (WHERE date >= CAST(as_of - INTERVAL 7 DAY AS DATE)), 0) AS tx_7d,
         coalesce(sum(tx) FILTER (WHERE date >= CAST(as_of - INTERVAL 30 DAY AS DATE)), 0) AS tx_30d
  FROM e, a
),
w AS (SELECT max(date) AS last_date FROM staged WHERE coalesce(depositor, withdrawer) IS NOT NULL
      GROUP BY coalesce(depositor, withdrawer)),
u AS (
  SELECT count(*) FILTER (WHERE last_date = as_of) AS users_24h,
         count(*) FILTER (WHERE last_date >= CAST(as_of - INTERVAL 7 DAY AS DATE)) AS users_7d,
         count(*) FILTER (WHERE last_date >= CAST(as_of - INTERVAL 30 DAY AS DATE)) AS users_30d,
         count(*) AS users_all
  FROM w, a
)
SELECT as_of, tvl, tvl_high, tvl_high_date,
       CASE WHEN tvl_high = 0 THEN NULL ELSE (tvl - tvl_high) / tvl_high * 100 END AS pct_from_high,
       volume_24h, volume_7d, volume_30d, volume_all, tx_24h, tx_7d, tx_30d, tx_all,
       users_24h, users_7d, users_30d, users_all,
       coalesce(CASE WHEN tl7 = 0 THEN NULL ELSE (tvl - tl7) / tl7 * 100 END, 0.0) AS tvl_growth_7,
       coalesce(CASE WHEN tl30 = 0 THEN NULL ELSE (tvl - tl30) / tl30 * 100 END, 0.0) AS tvl_growth_30,
       volume_all / greatest(date_diff('day', first_date, as_of), 1) AS volume_per_day
FROM a, p, u"""

BRIDGE_HEALTH_SQL = STAGED + """,
e AS (
  SELECT *, CASE WHEN lag(tvl_usd) OVER o = 0 THEN NULL
                 ELSE (tvl_usd - lag(tvl_usd) OVER o) / lag(tvl_usd) OVER o * 100 END AS pct,
         avg(volume_usd) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
         avg(volume_usd) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
         row_number() OVER (ORDER BY date DESC) AS k
  FROM d2 WINDOW o AS (ORDER BY date)
),
l30 AS (SELECT *, max(tvl_usd) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
        FROM e WHERE k <= 30),
s30 AS (SELECT stddev_samp(pct) AS vol,
               abs(min(CASE WHEN peak = 0 THEN NULL ELSE (tvl_usd - peak) / peak END)) * 100 AS mdd FROM l30),
n AS (SELECT count(*) AS n, max_by(ma7, date) AS m7, max_by(ma30, date) AS m30,
             sum(withdrawals_usd) FILTER (WHERE k <= 7) AS w7, sum(deposits_usd) FILTER (WHERE k <= 7) AS d7 FROM e),
st AS (SELECT coalesce(min(k) FILTER (WHERE NOT net_flow_usd < 0) - 1, count(*)) AS streak FROM e),
big AS (SELECT max(usd) AS largest_tx_usd, sum(usd) AS total_usd FROM staged),
top AS (SELECT sum(usd) AS top_usd FROM (SELECT usd FROM staged ORDER BY usd DESC, transaction_hash, log_index LIMIT 10)),
one AS (
  SELECT CASE WHEN n >= 30 THEN coalesce(vol, 0.0) ELSE 0.0 END AS volatility,
         CASE WHEN n >= 30 THEN coalesce(mdd, 0.0) ELSE 0.0 END AS max_drawdown,
         CASE WHEN n >= 30 THEN m7 - m30 ELSE 0.0 END AS momentum,
         CASE WHEN n >= 7 AND d7 > 0 THEN w7 / d7 ELSE 0.0 END AS outflow_ratio,
         CAST(streak AS BIGINT) AS outflow_streak, largest_tx_usd,
         CASE WHEN total_usd = 0 THEN NULL ELSE top_usd / total_usd * 100 END AS top10_share
  FROM n, s30, st, big, top
),
scored AS (
  SELECT *, CAST((CASE WHEN volatility > 15 THEN 2 ELSE 0 END) + (CASE WHEN outflow_streak > 3 THEN 2 ELSE 0 END)
                 + (CASE WHEN top10_share > 50 THEN 1 ELSE 0 END) + (CASE WHEN outflow_ratio > 1.2 THEN 1 ELSE 0 END)
                 AS INTEGER) AS score
  FROM one
)
SELECT *, CASE WHEN score <= 2 THEN 'LOW' WHEN score <= 4 THEN 'MEDIUM' ELSE 'HIGH' END AS risk FROM scored"""

BRIDGE_TOKEN_FLOWS_WEEKLY_SQL = f"""WITH {DIMS},
ev AS (SELECT DISTINCT ON (transaction_hash, log_index) *, {addr('token')} AS address FROM bridge_events
       WHERE entity IN ('AssetsLocked', 'AssetsUnlocked')),
v AS (
  SELECT coalesce(t.symbol, ev.address) AS symbol, entity = 'AssetsLocked' AS dep,
         (date_trunc('week', {dt('timestamp_')}) + INTERVAL 6 DAY)::DATE AS week_end,
         coalesce({signed('ev.amount', 'coalesce(t.decimals, 18)')}, 0) AS v
  FROM ev LEFT JOIN tokens t USING (address)
),
w AS (
  SELECT symbol, week_end, sum(CASE WHEN dep THEN v ELSE 0 END) AS deposits, sum(CASE WHEN dep THEN 0 ELSE v END) AS withdrawals,
         sum(CASE WHEN dep THEN v ELSE -v END) AS net_flow, sum(v) AS volume, count(*) FILTER (dep) AS deposit_count,
         count(*) FILTER (NOT dep) AS withdrawal_count
  FROM v GROUP BY ALL
),
every AS (SELECT symbol, unnest(range(min(week_end), (SELECT max(week_end) FROM w) + INTERVAL 1 DAY, INTERVAL 7 DAY))::DATE AS week_end FROM w GROUP BY symbol)
SELECT symbol, week_end, coalesce(deposits, 0) AS deposits, coalesce(withdrawals, 0) AS withdrawals, coalesce(net_flow, 0) AS net_flow,
       coalesce(volume, 0) AS volume, coalesce(deposit_count, 0) AS deposit_count, coalesce(withdrawal_count, 0) AS withdrawal_count,
       sum(coalesce(net_flow, 0)) OVER (PARTITION BY symbol ORDER BY week_end) AS tvl
FROM every LEFT JOIN w USING (symbol, week_end)"""
