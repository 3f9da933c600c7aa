"""Row-level classification, banding and filtering operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def dedup_logs(df: DataFrame, keys=("transaction_hash", "log_index"), deduplicated: bool = False) -> DataFrame:
    """One row per log key. Replayed pages repeat logs exactly, so any copy will do.
    Rows of a keyed raw table are ``deduplicated`` already and pass without a shuffle."""
    return df if deduplicated else df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The newest row of each key: max_by over a struct of the order, aggregated map-side
    first so a hot key never ships all its rows to one task."""
    other = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*other), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in other])


def classify_transfer(from_col, to_col, zero: str = ZERO_ADDRESS) -> Column:
    """withdrawal when sent to the zero address (wins), deposit when sent from it, else transfer."""
    f = F.col(from_col) if isinstance(from_col, str) else from_col
    t = F.col(to_col) if isinstance(to_col, str) else to_col
    return F.when(t == zero, "withdrawal").when(f == zero, "deposit").otherwise("transfer")


def bucket_fixed(value, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins (lo, hi]; below or on the lowest edge there is no label."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > lo) & (v <= hi) if hi != float("inf") else (v > lo)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def band_upper(value, limits: list[float], labels: list[str]) -> Column:
    """First label whose upper limit (inclusive) holds the value; the last label takes the rest.
    Null gives null."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for lim, label in zip(limits, labels[:-1]):
        expr = F.when(v <= lim, label) if expr is None else expr.when(v <= lim, label)
    return F.when(v.isNotNull(), expr.otherwise(labels[-1]))


def rule_score(rules: list[tuple[Column, int]]) -> Column:
    """Sum of points for each rule met."""
    total = F.lit(0)
    for cond, pts in rules:
        total = total + F.when(cond, F.lit(pts)).otherwise(F.lit(0))
    return total


def multi_label(df: DataFrame, rules: list[tuple[Column, object]], out: str) -> DataFrame:
    """One output row for each rule a row meets, in one scan."""
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(tag)) for cond, tag in rules]))
    return df.withColumn(out, F.explode(tags))


def stack_roles(df: DataFrame, roles: dict[str, str], keep: list[str], out: str = "wallet",
                role_col: str = "role") -> DataFrame:
    """Several role columns become one ``out`` column with its role; nulls are dropped."""
    arr = F.array(*[F.struct(F.lit(r).alias(role_col), F.col(c).alias(out)) for r, c in roles.items()])
    return (df.select(*keep, F.inline(arr)).where(F.col(out).isNotNull()))
