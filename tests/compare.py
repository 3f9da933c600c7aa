"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "token_registry", "pool_registry", "price_quotes", "pool_day_stats", "bridge_events",
    "trove_updates", "trove_liquidations", "token_transfers", "pool_events", "pool_swaps",
    "reserve_syncs", "stakes", "market_items", "market_events", "tx_records", "app_records",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(source_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple):
        return tuple(sorted(v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(spark_df, con, sql: str, key=None):
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    exp = rows_of([dict(zip(names, r)) for r in rel.fetchall()], cols)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs oracle {len(exp)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(row):
        return tuple((x is None, str(x)) for x in (row[i] for i in idx))

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b), f"column {c}: spark {a!r} vs oracle {b!r} in row {g}"
