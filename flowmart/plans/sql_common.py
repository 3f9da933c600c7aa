"""SQL fragments (DuckDB dialect) shared by the reference SQL of the marts.

The reference SQL states what a mart returns as plainly as possible, over the
raw tables registered as views under their own names. It exists to test the
Spark plans against an independent formulation.
"""

WS = r"'^\s+|\s+$'"


def trim(c: str) -> str:
    return f"regexp_replace({c}, {WS}, '', 'g')"


def addr(c: str) -> str:
    return f"lower({trim(c)})"


def digits(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({trim(c)}, '[0-9]+') THEN {trim(c)} END)"


def scale(raw: str, dec: str) -> str:
    """Exact raw/10^dec as DECIMAL(38,18) by placing the decimal point in the text."""
    d = digits(raw)
    padded = f"(CASE WHEN length({d}) > {dec} THEN {d} ELSE lpad({d}, {dec} + 1, '0') END)"
    return (f"TRY_CAST(substr({padded}, 1, length({padded}) - {dec}) || '.' || "
            f"right({padded}, {dec}) AS DECIMAL(38,18))")


def signed(raw: str, dec: str) -> str:
    """Like ``scale``, but a minus sign is allowed."""
    t = trim(raw)
    return f"(CASE WHEN {t} LIKE '-%' THEN -{scale(f'substr({t}, 2)', dec)} ELSE {scale(raw, dec)} END)"


def micros(epoch: str) -> str:
    return (f"(CASE WHEN {epoch} > 1000000000000000 THEN {epoch} "
            f"WHEN {epoch} > 1000000000000 THEN {epoch} * 1000 ELSE {epoch} * 1000000 END)")


def ts(epoch: str) -> str:
    return f"make_timestamp({micros(epoch)})"


def dt(epoch: str) -> str:
    return f"CAST(make_timestamp({micros(epoch)}) AS DATE)"


PRICES = """prices AS (
  SELECT price_id, arg_max(usd, quoted_at) AS usd
  FROM price_quotes WHERE usd IS NOT NULL AND NOT isnan(usd) GROUP BY price_id
)"""

TOKENS = f"""tokens AS (
  SELECT {addr('address')} AS address, symbol AS raw_symbol, coalesce(alias, symbol) AS symbol,
         token_type, decimals, coalesce(pegged, false) AS pegged,
         CASE WHEN coalesce(pegged, false) THEN 1.0 ELSE p.usd END AS usd_rate
  FROM token_registry t LEFT JOIN prices p USING (price_id)
)"""

SYMBOLS = """symbols AS (
  SELECT raw_symbol AS lookup_symbol, arg_min(symbol, address) AS symbol,
         arg_min(decimals, address) AS decimals, arg_min(usd_rate, address) AS usd_rate,
         arg_min(pegged, address) AS pegged, arg_min(token_type, address) AS token_type
  FROM tokens GROUP BY raw_symbol
)"""

POOLS = f"""pools AS (
  SELECT {addr('r.address')} AS address, r.pool, r.display_name, r.token0, r.token1,
         s0.symbol AS symbol0, s1.symbol AS symbol1, s0.decimals AS decimals0,
         s1.decimals AS decimals1, s0.usd_rate AS rate0, s1.usd_rate AS rate1,
         coalesce(s0.pegged, false) AS pegged0, coalesce(s1.pegged, false) AS pegged1
  FROM pool_registry r
  LEFT JOIN symbols s0 ON s0.lookup_symbol = r.token0
  LEFT JOIN symbols s1 ON s1.lookup_symbol = r.token1
)"""

DIMS = ",\n".join([PRICES, TOKENS, SYMBOLS, POOLS])
