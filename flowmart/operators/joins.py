"""Joins to dimensions and between event tables.

Dimensions (tokens, pools, prices, bands) are small and do not grow with the
event tables, so they are broadcast -- but only after their row count has been
checked; a dimension above the limit falls back to a shuffled join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_ROW_LIMIT = 1_000_000


_SIZE_CHECKS: dict[tuple, bool] = {}


def bounded_broadcast(dim: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows.

    The same registry is joined by many marts, so the row count is checked once per
    dimension plan and set of input files: files landed later (a grown registry)
    are checked again."""
    key = (dim.semanticHash(), tuple(sorted(dim.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = dim.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(dim) if small else dim


def lookup_join(df: DataFrame, dim: DataFrame, on, how: str = "left",
                max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Left (or inner) join of a fact table to a size-checked dimension."""
    return df.join(bounded_broadcast(dim, max_rows), on, how)


def exclude_keys(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``other`` (distributed anti join)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(other.select(*keys).distinct(), keys, "left_anti")


def align_series(left: DataFrame, right: DataFrame, keys, fill: float = 0, carried=()) -> DataFrame:
    """Full outer join of two aggregates on shared keys, gaps filled with ``fill``. Columns
    in ``carried`` stay null there, for ``windows.last_known`` to fill."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    joined = left.join(right, keys, "full")
    values = [c for c in joined.columns if c not in keys and c not in carried]
    return joined.fillna(fill, subset=values) if values else joined


def natural_outer_merge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full join on every shared column, null-safe; equals a union when nothing matches."""
    shared = [c for c in left.columns if c in right.columns]
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for c in shared:
        term = F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = term if cond is None else cond & term
    joined = l.join(r, cond, "full")
    cols = [F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c) for c in shared]
    cols += [F.col(f"l.{c}") for c in left.columns if c not in shared]
    cols += [F.col(f"r.{c}") for c in right.columns if c not in shared]
    return joined.select(*cols)


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], at: str, newest: list[str], out: str,
              slice_width: int) -> DataFrame:
    """``left`` with the newest row of ``right`` before each row as the struct ``out``.

    Rows match on ``keys``, and the number ``at`` (such as a second) must be smaller on the
    right; of several such rows the last by ``at`` and ``newest`` is taken, and without any,
    ``out`` is null. Both sides are cut into slices of ``slice_width`` along ``at``, so that a
    key with many rows is spread over tasks. What a slice needs from earlier ones is carried
    over by a table of one row per key and slice."""
    values = F.struct(*[F.col(c) for c in right.columns if c not in keys])
    latest = right.groupBy(*keys, at).agg(F.max_by(values, F.struct(*newest)).alias(out))
    both = left.withColumns({out: F.lit(None).cast(latest.schema[out].dataType), "_left": F.lit(True)}).unionByName(
        latest.withColumn("_left", F.lit(False)), allowMissingColumns=True).withColumn("_slice", F.floor(F.col(at) / slice_width))
    slices = both.groupBy(*keys, "_slice").agg(F.max_by(out, F.when(F.col(out).isNotNull(), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    before = Window.partitionBy(*keys, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn(out, F.last(out, ignorenulls=True).over(before)).where("_left")
    return found.join(carried, [*keys, "_slice"]).withColumn(out, F.coalesce(out, "_carried")).select(*left.columns, out)
