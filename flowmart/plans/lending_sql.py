"""Reference SQL (DuckDB) for the lending marts; see ``sql_common``."""

from flowmart.plans.sql_common import DIMS, addr, dt, scale, trim, ts

LOANS = f"""WITH {DIMS},
btc AS (SELECT max(usd_rate) AS btc_usd FROM tokens WHERE symbol = 'BTC'),
u AS (SELECT DISTINCT ON (transaction_hash, log_index) * FROM trove_updates),
loans AS (
  SELECT transaction_hash, log_index, block_number, {ts('timestamp_')} AS ts, {dt('timestamp_')} AS date,
         {addr('borrower')} AS borrower, CAST({trim('operation')} AS INTEGER) AS operation,
         {scale('principal', '18')} AS principal, {scale('coll', '18')} AS coll,
         {scale('stake', '18')} AS stake, {scale('interest', '18')} AS interest
  FROM u WHERE {trim('operation')} IN ('0', '1', '2', '3')
),
staged AS (
  SELECT l.*, CAST(coll AS DOUBLE) * btc_usd AS coll_usd,
         CASE WHEN principal = 0 AND CAST(coll AS DOUBLE) * btc_usd = 0 THEN 0.0
              WHEN principal <> 0 THEN CAST(coll AS DOUBLE) * btc_usd / CAST(principal AS DOUBLE) END AS coll_ratio,
         CAST(1 AS BIGINT) AS count
  FROM loans l CROSS JOIN btc
),
liq AS (
  SELECT DISTINCT ON (transaction_hash, log_index) transaction_hash, log_index, {dt('timestamp_')} AS date,
         {addr('borrower')} AS borrower, {scale('debt', '18')} AS debt, {scale('coll', '18')} AS coll,
         {scale('liquidated_principal', '18')} AS principal, {scale('liquidated_interest', '18')} AS interest
  FROM trove_liquidations
),
latest AS (
  SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY borrower ORDER BY ts DESC, block_number DESC, log_index DESC) = 1
),
positions AS (
  SELECT borrower, date AS last_date, operation, principal, coll, interest, coll_usd, coll_ratio,
         coll_ratio - 1.3 AS liquidation_buffer,
         CASE WHEN coll_ratio - 1.3 <= 0 THEN 'Critical' WHEN coll_ratio - 1.3 <= 0.1 THEN 'High'
              WHEN coll_ratio - 1.3 <= 0.3 THEN 'Medium' WHEN coll_ratio IS NOT NULL THEN 'Low' END AS risk
  FROM latest WHERE operation <> 1 AND borrower NOT IN (SELECT borrower FROM liq WHERE borrower IS NOT NULL)
)"""

LOAN_STAGING_SQL = LOANS + """
SELECT transaction_hash, log_index, ts, date, borrower, operation, principal, coll, stake, interest, coll_usd,
       coll_ratio, count FROM staged"""

LOAN_LIQUIDATIONS_SQL = LOANS + """
SELECT * FROM liq"""

LOAN_OPEN_POSITIONS_SQL = LOANS + """
SELECT * FROM positions"""

LOAN_RISK_DISTRIBUTION_SQL = LOANS + """,
bands(band) AS (VALUES ('Critical'), ('High'), ('Medium'), ('Low'))
SELECT b.band, count(p.borrower) AS loans, coalesce(sum(p.principal), 0)::DECIMAL(38,18) AS principal,
       coalesce(sum(p.coll), 0)::DECIMAL(38,18) AS coll, avg(p.liquidation_buffer) AS avg_buffer
FROM bands b LEFT JOIN positions p ON p.risk = b.band GROUP BY b.band"""

LOAN_SYSTEM_SUMMARY_SQL = LOANS + """
SELECT (SELECT sum(principal) FROM staged WHERE operation = 0)::DECIMAL(38,18) AS total_borrowed,
       (SELECT count(*) FROM staged WHERE operation = 0) AS loans,
       (SELECT count(DISTINCT borrower) FROM staged WHERE operation = 0) AS borrowers,
       (SELECT count(*) FROM staged WHERE operation = 1) AS closes,
       (SELECT count(*) FROM positions) AS open_loans,
       (SELECT count(*) FROM liq) AS liquidations,
       (SELECT sum(debt) FROM liq)::DECIMAL(38,18) AS liquidated_debt,
       (SELECT sum(coll) FROM liq)::DECIMAL(38,18) AS liquidated_coll,
       (SELECT CASE WHEN sum(principal + interest) = 0 THEN NULL
               ELSE CAST(sum(coll) AS DOUBLE) * (SELECT btc_usd FROM btc) / CAST(sum(principal + interest) AS DOUBLE) * 100 END
        FROM positions) AS tcr"""

LOAN_ADJUSTMENTS_SQL = LOANS + """,
adj AS (SELECT * FROM staged WHERE operation = 2 AND borrower NOT IN (SELECT borrower FROM liq WHERE borrower IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY borrower ORDER BY ts, block_number, log_index) AS rn,
         first(principal IGNORE NULLS) OVER w AS pi, first(coll IGNORE NULLS) OVER w AS ci
  FROM adj
  WINDOW w AS (PARTITION BY borrower ORDER BY ts, block_number, log_index ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
rules(type) AS (VALUES (1), (2), (3), (4))
SELECT transaction_hash, log_index, borrower, date, CAST(type AS INTEGER) AS type, principal, coll
FROM ranked CROSS JOIN rules
WHERE rn > 1 AND ((type = 1 AND principal > pi) OR (type = 2 AND coll > ci) OR (type = 4 AND principal < pi)
                  OR (type = 3 AND coll < ci))"""

BORROW_DAILY_SQL = LOANS + """,
d AS (
  SELECT date, count(*) AS loans, count(DISTINCT borrower) AS borrowers, sum(principal)::DECIMAL(38,18) AS principal,
         sum(coll)::DECIMAL(38,18) AS coll
  FROM staged WHERE operation = 0 GROUP BY date
),
c AS (
  SELECT *, sum(principal) OVER w AS cumulative_principal, sum(loans) OVER w AS cumulative_loans FROM d
  WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, loans, borrowers, principal, coll, cumulative_principal::DECIMAL(38,18) AS cumulative_principal,
       CAST(cumulative_loans AS BIGINT) AS cumulative_loans,
       CASE WHEN lag(cumulative_principal) OVER o = 0 THEN NULL
            ELSE CAST(cumulative_principal AS DOUBLE) / CAST(lag(cumulative_principal) OVER o AS DOUBLE) - 1 END AS principal_growth,
       CASE WHEN lag(cumulative_loans) OVER o = 0 THEN NULL
            ELSE CAST(cumulative_loans AS DOUBLE) / lag(cumulative_loans) OVER o - 1 END AS loans_growth,
       avg(CAST(principal AS DOUBLE)) OVER w30 AS principal_ma30, avg(CAST(loans AS DOUBLE)) OVER w30 AS loans_ma30
FROM c
WINDOW o AS (ORDER BY date), w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

LOAN_DAILY_SQL = LOANS + """,
ops AS (
  SELECT date,
         count(*) FILTER (WHERE operation = 0) AS opens, count(*) FILTER (WHERE operation = 1) AS closes,
         count(*) FILTER (WHERE operation = 2) AS adjustments,
         count(DISTINCT borrower) FILTER (WHERE operation = 0) AS open_borrowers,
         count(DISTINCT borrower) FILTER (WHERE operation = 1) AS close_borrowers,
         count(DISTINCT borrower) FILTER (WHERE operation = 2) AS adjust_borrowers,
         coalesce(sum(principal) FILTER (WHERE operation = 0), 0)::DECIMAL(38,18) AS gross_principal,
         coalesce(sum(coll) FILTER (WHERE operation = 0), 0)::DECIMAL(38,18) AS gross_coll
  FROM staged GROUP BY date
),
net AS (SELECT date, sum(principal) AS np, sum(coll) AS nc FROM latest GROUP BY date),
d AS (
  SELECT ops.*, coalesce(np, 0)::DECIMAL(38,18) AS net_principal, coalesce(nc, 0)::DECIMAL(38,18) AS net_coll
  FROM ops LEFT JOIN net USING (date)
),
x AS (
  SELECT *, avg(CAST(gross_principal AS DOUBLE)) OVER w30 AS g30, avg(CAST(net_principal AS DOUBLE)) OVER w30 AS n30,
         sum(gross_principal) OVER wc AS cg, sum(net_principal) OVER wc AS cn,
         lag(gross_principal, 7) OVER o AS g7, lag(net_principal, 7) OVER o AS n7
  FROM d
  WINDOW w30 AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), o AS (ORDER BY date)
)
SELECT date, opens, closes, adjustments, open_borrowers, close_borrowers, adjust_borrowers, gross_principal,
       gross_coll, net_principal, net_coll, coalesce(g30, 0.0) AS gross_principal_ma30,
       coalesce(n30, 0.0) AS net_principal_ma30, cg::DECIMAL(38,18) AS cumulative_gross_principal,
       cn::DECIMAL(38,18) AS cumulative_net_principal,
       coalesce(CASE WHEN g7 <> 0 THEN CAST(gross_principal AS DOUBLE) / CAST(g7 AS DOUBLE) - 1 END, 0.0) AS gross_principal_change7,
       coalesce(CASE WHEN n7 <> 0 THEN CAST(net_principal AS DOUBLE) / CAST(n7 AS DOUBLE) - 1 END, 0.0) AS net_principal_change7
FROM x"""

LENDING_REFRESH_SQL = LOANS + """
SELECT borrower, last_date, principal, coll, interest, coll_usd, coll_ratio, liquidation_buffer, risk FROM positions"""

BORROW_WEEKLY_SQL = LOANS + """,
wk AS (
  SELECT CAST(date - (dayofweek(date)) * INTERVAL 1 DAY AS DATE) AS week_start, count(*) AS loans,
         coalesce(sum(principal), 0) AS principal
  FROM staged WHERE operation = 0 GROUP BY 1
),
spine AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM wk),
f AS (SELECT s.week_start, CAST(coalesce(loans, 0) AS BIGINT) AS loans, coalesce(principal, 0)::DECIMAL(38,18) AS principal
      FROM spine s LEFT JOIN wk USING (week_start))
SELECT week_start, loans, principal,
       sum(principal) OVER (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,18) AS cumulative_principal,
       CASE WHEN lag(principal) OVER (ORDER BY week_start) <> 0
            THEN CAST(principal AS DOUBLE) / CAST(lag(principal) OVER (ORDER BY week_start) AS DOUBLE) - 1 END AS principal_change
FROM f"""

BORROW_SUMMARY_SQL = LOANS + """,
o AS (SELECT * FROM staged WHERE operation = 0),
d AS (SELECT date, sum(principal) AS p, count(*) AS n, count(DISTINCT borrower) AS b FROM o GROUP BY date)
SELECT (SELECT CAST(avg(principal) AS DOUBLE) FROM o) AS avg_principal,
       (SELECT quantile_cont(CAST(principal AS DOUBLE), 0.5) FROM o) AS median_principal,
       (SELECT CAST(avg(coll) AS DOUBLE) FROM o) AS avg_coll,
       (SELECT CAST(avg(p) AS DOUBLE) FROM d) AS avg_daily_principal,
       (SELECT avg(n) FROM d) AS avg_daily_loans, (SELECT avg(b) FROM d) AS avg_daily_borrowers"""

BORROW_SIZE_BINS_SQL = LOANS + """,
o AS (SELECT *, CAST(principal AS DOUBLE) AS p FROM staged WHERE operation = 0 AND principal IS NOT NULL),
q AS (SELECT quantile_cont(p, 0.0) AS q0, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS q2,
             quantile_cont(p, 0.75) AS q3, quantile_cont(p, 1.0) AS q4 FROM o),
b AS (SELECT o.*, CASE WHEN p <= q1 THEN 'Low' WHEN p <= q2 THEN 'Med-Low' WHEN p <= q3 THEN 'Med-High'
                       ELSE 'High' END AS band FROM o, q),
per AS (SELECT band, count(*) AS loans, count(DISTINCT borrower) AS borrowers, sum(principal) AS principal,
               sum(coll) AS coll, avg(p) AS avg_principal FROM b GROUP BY band),
bands AS (SELECT * FROM (VALUES ('Low', 0), ('Med-Low', 1), ('Med-High', 2), ('High', 3)) t(band, i))
SELECT bands.band, coalesce(loans, 0) AS loans, coalesce(borrowers, 0) AS borrowers,
       coalesce(principal, 0) AS principal, coalesce(coll, 0) AS coll, avg_principal,
       CASE i WHEN 0 THEN 0.0 WHEN 1 THEN q1 WHEN 2 THEN q2 ELSE q3 END AS bin_min,
       CASE i WHEN 0 THEN q1 WHEN 1 THEN q2 WHEN 2 THEN q3 ELSE q4 END AS bin_max
FROM bands CROSS JOIN q LEFT JOIN per USING (band)"""

LOAN_EDITS_SQL = LOANS + """
SELECT a.transaction_hash, a.log_index, o.transaction_hash AS open_hash, o.log_index AS open_log_index,
       a.borrower, a.date, a.principal, a.coll, o.principal AS open_principal, o.coll AS open_coll
FROM loans a LEFT JOIN loans o
  ON o.operation = 0 AND o.borrower = a.borrower
 AND (o.ts < a.ts OR (o.ts = a.ts AND (o.block_number < a.block_number
      OR (o.block_number = a.block_number AND o.log_index < a.log_index))))
WHERE a.operation = 2"""
