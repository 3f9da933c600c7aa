"""Reference SQL (DuckDB) for loan book, revenue, provider, holder and slippage marts; see
``sql_common``. Each states its mart day by day, without the marts' shortcuts."""

from flowmart.plans.sql_common import DIMS, PRICES, TOKENS, addr, digits, dt, micros, signed


def _days(sources: str) -> str:
    return f"""days AS (SELECT unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date FROM ({sources}))"""


def _value(raw: str, decimals: str) -> str:
    return f"coalesce({signed(raw, decimals)}, 0)"


_LOANS = f"""u AS (
  SELECT {addr('borrower')} AS borrower, {dt('timestamp_')} AS date, operation, {_value('principal', '18')} AS principal,
         {_value('interest', '18')} AS interest, {_value('coll', '18')} AS coll,
         row({micros('timestamp_')}, block_number, log_index, transaction_hash) AS o FROM trove_updates)"""

LOAN_BOOK_SQL = f"""WITH {PRICES}, {_LOANS},
l AS (SELECT {addr('borrower')} AS borrower, {dt('timestamp_')} AS date FROM trove_liquidations),
{_days('SELECT date FROM u UNION ALL SELECT date FROM l')},
p AS (SELECT usd FROM prices WHERE price_id = 'bitcoin'),
s AS (SELECT days.date AS day, arg_max(u, o) AS u FROM days JOIN u ON u.date <= days.date GROUP BY days.date, borrower),
a AS (SELECT day, u.* FROM s WHERE trim(u.operation) <> '1' AND NOT EXISTS (SELECT 1 FROM l WHERE l.borrower = u.borrower AND l.date <= day)),
g AS (
  SELECT day, count(*) AS n, sum(principal) AS principal, sum(interest) AS interest, sum(coll) AS coll,
         sum(greatest(principal::DOUBLE + interest::DOUBLE - coll::DOUBLE * (SELECT usd FROM p), 0)) AS bad FROM a GROUP BY day)
SELECT date, coalesce(n, 0) AS open_loans, coalesce(principal, 0) AS principal, coalesce(interest, 0) AS interest, coalesce(coll, 0) AS coll,
       coll::DOUBLE * (SELECT usd FROM p) / nullif(principal::DOUBLE + interest::DOUBLE, 0) * 100 AS tcr, coalesce(bad, 0.0) AS bad_debt_usd
FROM days LEFT JOIN g ON day = date"""

_LEGS = f"""e AS (SELECT DISTINCT ON (transaction_hash, log_index) *, {dt('timestamp_')} AS date FROM pool_events),
legs AS (
  SELECT e.kind, e.date, {addr('e.sender')} AS sender, p.pool,
         coalesce({_value('e.amount0', 'coalesce(p.decimals0, 18)')}::DOUBLE * coalesce(p.rate0, 0), 0)
         + coalesce({_value('e.amount1', 'coalesce(p.decimals1, 18)')}::DOUBLE * coalesce(p.rate1, 0), 0) AS usd
  FROM e LEFT JOIN pools p ON p.address = {addr('e.pool')})"""

REVENUE_SQL = f"""WITH {DIMS}, {_LEGS},
t AS (SELECT DISTINCT ON (transaction_hash, log_index) {dt('timestamp_')} AS date, trim(operation) AS op, {_value('principal', '18')}::DOUBLE AS p,
             {_value('interest', '18')}::DOUBLE AS i FROM trove_updates WHERE trim(operation) IN ('0', '3')),
f AS (SELECT date, usd FROM legs WHERE kind = 'fee'),
{_days('SELECT date FROM t UNION ALL SELECT date FROM f')},
a AS (SELECT date, sum(CASE WHEN op = '0' THEN p * 0.001 ELSE 0 END) AS i, sum(CASE WHEN op = '3' THEN (p + i - 200) * 0.0002 ELSE 0 END) AS r FROM t GROUP BY date),
b AS (SELECT date, sum(usd) AS s FROM f GROUP BY date),
d AS (SELECT date, coalesce(i, 0.0) AS issuance_fees_usd, coalesce(r, 0.0) AS refinance_fees_usd, coalesce(s, 0.0) AS swap_fees_usd
      FROM days LEFT JOIN a USING (date) LEFT JOIN b USING (date))
SELECT *, issuance_fees_usd + refinance_fees_usd + swap_fees_usd AS total_usd,
       sum(issuance_fees_usd + refinance_fees_usd + swap_fees_usd) OVER (ORDER BY date) AS cumulative_usd FROM d"""

PROVIDER_INCOME_SQL = f"""WITH {DIMS}, {_LEGS},
c AS (SELECT pool, sender, date, sum(CASE kind WHEN 'mint' THEN usd ELSE -usd END) AS change FROM legs
      WHERE kind IN ('mint', 'burn') AND pool IS NOT NULL GROUP BY ALL),
f AS (SELECT pool, date, sum(usd) AS fees FROM legs WHERE kind = 'fee' AND pool IS NOT NULL GROUP BY ALL),
p AS (SELECT f.pool, f.date, f.fees, c.sender, sum(change) AS position FROM f JOIN c ON c.pool = f.pool AND c.date < f.date GROUP BY ALL HAVING sum(change) > 1e-9),
i AS (SELECT pool, sender, sum(share) AS fees_usd FROM (
        SELECT pool, sender, fees * position / sum(position) OVER (PARTITION BY pool, date) AS share FROM p) GROUP BY ALL),
s AS (SELECT pool, sender, sum(CASE kind WHEN 'mint' THEN usd ELSE 0 END) AS deposits_usd, sum(CASE kind WHEN 'burn' THEN usd ELSE 0 END) AS withdrawals_usd
      FROM legs WHERE kind IN ('mint', 'burn') AND pool IS NOT NULL GROUP BY ALL)
SELECT pool, sender AS provider, deposits_usd, withdrawals_usd, coalesce(fees_usd, 0.0) AS fees_usd, coalesce(fees_usd, 0.0) / nullif(deposits_usd, 0) AS fee_return
FROM s LEFT JOIN i USING (pool, sender)"""

HOLDERS_SQL = f"""WITH {PRICES}, {TOKENS},
x AS (SELECT DISTINCT ON (transaction_hash, log_index) {addr('token')} AS token, {addr('from_address')} AS f, {addr('to_address')} AS t,
             value, {dt('timestamp_')} AS date FROM token_transfers),
v AS (SELECT x.token, f, t, date, {_value('value', 'coalesce(k.decimals, 18)')} AS v FROM x LEFT JOIN tokens k ON k.address = x.token),
m AS (SELECT token, wallet, date, sum(v) AS v FROM (SELECT token, t AS wallet, date, v FROM v UNION ALL SELECT token, f, date, -v FROM v)
      WHERE wallet <> '0x' || repeat('0', 40) GROUP BY ALL),
days AS (SELECT token, unnest(range(min(date), (SELECT max(date) FROM v) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date FROM v GROUP BY token),
b AS (SELECT d.token, d.date, wallet, sum(v) AS balance FROM days d JOIN m ON m.token = d.token AND m.date <= d.date GROUP BY ALL HAVING sum(v) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY token, date ORDER BY balance DESC) AS k FROM b),
g AS (SELECT token, date, count(*) AS holders, sum(balance) AS held, sum(balance) FILTER (k <= 10) AS top FROM r GROUP BY ALL)
SELECT token, date, coalesce(holders, 0) AS holders, coalesce(held, 0) AS held, top::DOUBLE / held::DOUBLE * 100 AS top10_share
FROM days LEFT JOIN g USING (token, date)"""


def _units(column: str) -> str:
    return f"TRY_CAST({digits(column)} AS DECIMAL(38,0))::DOUBLE"


SLIPPAGE_SQL = f"""WITH s AS (
  SELECT DISTINCT ON (s.transaction_hash, s.log_index) s.transaction_hash, s.log_index, p.pool, {dt('timestamp_')} AS date, p.address,
         {micros('timestamp_')} // 1000000 AS sec, {_units('amount0_in')} AS i0, {_units('amount0_out')} AS o0, {_units('amount1_in')} AS i1,
         {_units('amount1_out')} AS o1
  FROM pool_swaps s JOIN pool_registry p ON {addr('p.address')} = {addr('s.pool')}),
r AS (SELECT {addr('pool')} AS address, {micros('timestamp_')} // 1000000 AS sec, {_units('reserve0')} AS r0, {_units('reserve1')} AS r1,
             row({micros('timestamp_')}, block_number, log_index, transaction_hash) AS o FROM reserve_syncs),
n AS (SELECT s.transaction_hash, s.log_index, arg_max(row(r0, r1), o) AS r FROM s JOIN r ON r.address = lower(s.address) AND r.sec < s.sec
      WHERE r0 > 0 AND r1 > 0 GROUP BY ALL),
q AS (SELECT s.*, CASE WHEN o1 > 0 AND i0 > 0 THEN o1 / i0 / (r[2] / r[1]) WHEN o0 > 0 AND i1 > 0 THEN o0 / i1 / (r[1] / r[2]) END AS ratio
      FROM s LEFT JOIN n USING (transaction_hash, log_index))
SELECT pool, date, count(*) AS swaps, count(ratio) AS priced_swaps, avg((ratio - 1) * 100) AS avg_slippage, min((ratio - 1) * 100) AS worst_slippage
FROM q GROUP BY pool, date"""
