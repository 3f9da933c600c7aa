"""Exact percentiles by distributed rank selection.

Spark's ``percentile``/``median`` aggregates merge every distinct value of a
group into one buffer in one task: over a whole event table (the median swap,
the median loan) that buffer grows with the data. Here equal values are first
counted, so a value that half the rows share becomes one row. The distinct values
are range-partitioned on ``(group, value)`` -- so even a group holding a third of
them is spread over many slices -- and a value's ranks follow from the counts before
it in its slice and in the group's earlier slices. Only the values at the ranks a
percentile needs leave their slice.

The result equals Spark's ``percentile`` with linear interpolation: for ``n``
non-null values and fraction ``p`` the position is ``p * (n - 1)``, and a
position between two ranks interpolates between their values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.operators.joins import bounded_broadcast
from flowmart.operators.windows import ordered_slices

UNB = Window.unboundedPreceding


def _null_safe_on(left: str, right: str, keys: list[str]) -> Column | None:
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond


def exact_percentiles(df: DataFrame, value: str, fractions: dict[str, float],
                      group: list[str] | None = None, slices: int | None = None) -> DataFrame:
    """One row per group (one row overall without ``group``) with a double column
    per entry of ``fractions`` (output name -> fraction in [0, 1]).

    Null values are ignored; a group whose values are all null is absent, and
    without ``group`` an empty input gives one row of nulls.
    """
    group = list(group or [])
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    ranged = ordered_slices(counted, [*group, "_v"], n)
    per_slice = ranged.groupBy(*group, "_slice").agg(F.sum("_c").alias("_c"))
    by_group = Window.partitionBy(*group) if group else Window.partitionBy()
    offsets = per_slice.select(
        *group, "_slice",
        F.coalesce(F.sum("_c").over(by_group.orderBy("_slice").rowsBetween(UNB, -1)), F.lit(0)).alias("_off"),
        F.sum("_c").over(by_group).alias("_n"))

    def at(rank: Column) -> Column:
        """Whether the value's copies cover ``rank``."""
        return (rank > F.col("_last") - F.col("_c")) & (rank <= F.col("_last"))

    needed = None
    for p in fractions.values():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        hit = at(F.floor(pos) + 1) | at(F.ceil(pos) + 1)
        needed = hit if needed is None else needed | hit

    # overall, the offsets hold one row per slice; per group at most one row per
    # group plus one per slice, so their size is checked before broadcasting
    small = bounded_broadcast(offsets) if group else F.broadcast(offsets)
    cond = _null_safe_on("r", "o", group)
    slice_on = F.col("r._slice") == F.col("o._slice")
    in_slice = Window.partitionBy("_slice", *group).orderBy("_v").rowsBetween(UNB, 0)
    ranked = ranged.withColumn("_upto", F.sum("_c").over(in_slice))
    joined = ranked.alias("r").join(small.alias("o"), slice_on if cond is None else cond & slice_on)
    picked = joined.select(
        *[F.col(f"r.{g}").alias(g) for g in group], F.col("r._v").cast("double").alias("_v"),
        F.col("r._c").alias("_c"), (F.col("o._off") + F.col("r._upto")).alias("_last"), F.col("o._n").alias("_n"),
    ).where(needed)

    aggs = []
    for name, p in fractions.items():
        row_pos = F.lit(float(p)) * (F.col("_n") - 1)
        v_lo = F.max(F.when(at(F.floor(row_pos) + 1), F.col("_v")))
        v_hi = F.max(F.when(at(F.ceil(row_pos) + 1), F.col("_v")))
        pos = F.lit(float(p)) * (F.first("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.when(lo == hi, v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi).alias(name))
    if group:
        return picked.groupBy(*group).agg(*aggs)
    return picked.agg(*aggs)
