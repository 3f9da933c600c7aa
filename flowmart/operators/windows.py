"""Window operators over ordered series.

Frames count rows, not days: a quiet day has no row. Every window over events
carries an explicit total order. Windows without a partition key are only used
on aggregated daily series, whose size follows the calendar, not the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.session import checkpoint_dir

UNB = Window.unboundedPreceding


def series_window(order, partition=None):
    order = [order] if isinstance(order, (str, Column)) else list(order)
    w = Window.orderBy(*order)
    if partition:
        partition = [partition] if isinstance(partition, str) else list(partition)
        w = Window.partitionBy(*partition).orderBy(*order)
    return w


def running(order, partition=None):
    return series_window(order, partition).rowsBetween(UNB, 0)


def trailing(n: int, order, partition=None):
    return series_window(order, partition).rowsBetween(-(n - 1), 0)


def running_total(c, order, partition=None) -> Column:
    return F.sum(c).over(running(order, partition))


def running_max(c, order, partition=None) -> Column:
    return F.max(c).over(running(order, partition))


def rolling_mean(c, n: int, order, partition=None) -> Column:
    """Mean of up to the last ``n`` rows."""
    return F.avg(F.col(c) if isinstance(c, str) else c).over(trailing(n, order, partition))


def rolling_mean_strict(c, n: int, order, partition=None) -> Column:
    """Mean of the last ``n`` rows, null until the frame holds ``n`` non-null values."""
    col = F.col(c) if isinstance(c, str) else c
    w = trailing(n, order, partition)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def rolling_stddev(c, n: int, order, partition=None) -> Column:
    """Sample standard deviation of up to the last ``n`` rows; null for one value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.stddev_samp(col).over(trailing(n, order, partition))


def rolling_stddev_strict(c, n: int, order, partition=None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    w = trailing(n, order, partition)
    return F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w))


def lagged(c, k: int, order, partition=None, default=None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lag(col, k, default).over(series_window(order, partition))


def last_known(c, order, partition=None, default=0) -> Column:
    """The newest non-null value up to each row, ``default`` before the first."""
    return F.coalesce(F.last(c, ignorenulls=True).over(running(order, partition)), F.lit(default))


def deaccumulate(c, order, partition=None) -> Column:
    """Cumulative counter to increments; the first row keeps its value."""
    col = F.col(c) if isinstance(c, str) else c
    return col - F.lag(col, 1, 0).over(series_window(order, partition))


def percentile_rank(c, partition=None) -> Column:
    """Average rank of ties over the non-null count (pandas ``rank(pct=True)``); null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    order = col.asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    whole = (Window.partitionBy(*partition) if partition else Window.partitionBy())
    ties = Window.partitionBy(*(list(partition or []) + [col]))
    avg_rank = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return F.when(col.isNotNull(), avg_rank / F.count(col).over(whole))


def ordered_slices(df: DataFrame, order: list, slices: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with each row's slice
    number in ``_slice`` and an id that grows along the order within a slice in ``_id``.

    Range boundaries are drawn from a sample, and a second execution of the same
    exchange (a plan that uses it twice, or a rerun) may draw different ones. The
    slices are therefore checkpointed once to the session's shared checkpoint
    folder: every later use reads the same slices, and a lost executor's share is
    read back rather than redrawn. The explicit slice count also keeps adaptive
    execution from merging slices.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id()))
    return ranged.checkpoint(eager=True)


def ordered_running_sum(df: DataFrame, value: str, order: list, out: str,
                        slices: int | None = None) -> DataFrame:
    """Running sum of ``value`` over a whole table in a total ``order``.

    A window over the whole table would run in one task. Instead the table is
    range-partitioned on the order (balanced even when one day or wallet is
    hot), each slice takes a local running sum, and each slice adds the total
    of all slices before it. The slice totals table has one row per slice, so
    its size is bounded by the slice count and it is broadcast.
    """
    ranged = ordered_slices(df, order, slices)
    local = ranged.withColumn(
        "_local", F.sum(value).over(Window.partitionBy("_slice").orderBy("_id").rowsBetween(UNB, 0))
    )
    totals = ranged.groupBy("_slice").agg(F.sum(value).alias("_slice_total"))
    offsets = totals.select(
        "_slice",
        F.coalesce(
            F.sum("_slice_total").over(Window.orderBy("_slice").rowsBetween(UNB, -1)),
            F.lit(0).cast(totals.schema["_slice_total"].dataType),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_slice")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_slice", "_id", "_local", "_offset")
    )


def trailing_streak(df: DataFrame, condition: Column, order) -> DataFrame:
    """One row: the length of the final run of rows meeting ``condition``."""
    order = [order] if isinstance(order, str) else list(order)
    flagged = df.select(*order, F.coalesce(condition, F.lit(False)).alias("_ok"))
    last_break = flagged.where(~F.col("_ok")).agg(F.max(F.struct(*order)).alias("_lb"))
    return flagged.crossJoin(last_break).agg(
        F.count_if(F.col("_lb").isNull() | (F.struct(*order) > F.col("_lb"))).alias("streak")
    )


def overlapping_blocks(df: DataFrame, order: list, overlap: int, rows: int) -> DataFrame:
    """``df`` in blocks of ``rows`` rows along a total ``order``, for windows that look back
    ``overlap`` rows at most. Each block in ``_block`` also holds the last rows before it,
    marked by ``_before``; ``_at`` is the place in the order. A window over a block then sees
    all it needs, and no task orders more than one block."""
    placed = ordered_running_sum(df.withColumn("_one", F.lit(1).cast("long")), "_one", order, "_at").drop("_one")
    block = F.floor(F.col("_at") / rows)
    here = F.struct(block.alias("_block"), F.lit(False).alias("_before"))
    after = F.struct((block + 1).alias("_block"), F.lit(True).alias("_before"))
    copies = F.when(F.col("_at") % rows >= rows - overlap, F.array(here, after)).otherwise(F.array(here))
    return placed.select("*", F.inline(copies))
