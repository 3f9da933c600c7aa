"""Aggregation operators: conditional and calendar aggregates, shares, maps,
quantile edges, histograms and top-k concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.time import month_end, week_ending_sunday, week_starting_sunday


def calendar_spine(df: DataFrame, label: str, step: str) -> DataFrame:
    """Every label from the smallest to the largest in ``df`` (``step`` is an
    interval literal such as ``'7 days'`` or ``'1 month'``)."""
    bounds = df.agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    return bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step}"))).alias(label)
    )


def resample_calendar(daily: DataFrame, date_col: str, freq: str, sums: list[str],
                      lasts: list[str] = ()) -> DataFrame:
    """Re-bucket a daily series to weeks or months.

    ``freq``: ``week_sun_end`` (Monday-Sunday, labelled by the closing Sunday),
    ``week_sun_start`` (Sunday-Saturday, labelled by the opening Sunday) or
    ``month`` (labelled by the last day). Every bucket between the first and the
    last appears; empty buckets have sums 0 and carry the last value forward.
    """
    if freq == "week_sun_end":
        label, step = week_ending_sunday(date_col), "7 days"
    elif freq == "week_sun_start":
        label, step = week_starting_sunday(date_col), "7 days"
    elif freq == "month":
        label, step = month_end(date_col), "1 month"
    else:
        raise ValueError(freq)
    keyed = daily.withColumn("_bucket", label)
    aggs = [F.sum(c).alias(c) for c in sums]
    aggs += [F.max_by(c, date_col).alias(c) for c in lasts]
    buckets = keyed.groupBy("_bucket").agg(*aggs)
    if freq == "month":
        firsts = keyed.agg(F.trunc(F.min(date_col), "month").alias("_lo"),
                           F.trunc(F.max(date_col), "month").alias("_hi"))
        spine = firsts.select(F.explode(F.transform(
            F.sequence("_lo", "_hi", F.expr("INTERVAL 1 month")), F.last_day)).alias("_bucket"))
    else:
        spine = calendar_spine(buckets, "_bucket", step)
    out = spine.join(buckets, "_bucket", "left")
    for c in sums:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(daily.schema[c].dataType)))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    for c in lasts:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out


def weighted_mean(x, w) -> Column:
    """sum(x*w)/sum(w); the plain mean of x when sum(w) <= 0."""
    x = F.col(x) if isinstance(x, str) else x
    w = F.col(w) if isinstance(w, str) else w
    sw = F.sum(w)
    return F.when(sw > 0, F.sum(x * w) / sw).otherwise(F.avg(x))


def top_k_concentration(df: DataFrame, value: str, k: int, order_ties: list[str],
                        partition: list[str] | None = None, out: str = "top_share") -> DataFrame:
    """Percent of the total of ``value`` held by the ``k`` largest rows, overall or per key.

    The ``row_number() <= k`` filter lets Spark keep only the top rows of each
    partition before the shuffle, so a hot key does not ship all its rows.
    """
    partition = list(partition or [])
    order = [F.col(value).desc()] + [F.col(c).asc() for c in order_ties]
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    top = (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
           .groupBy(*partition).agg(F.sum(value).alias("_top")))
    tot = df.groupBy(*partition).agg(F.sum(value).alias("_tot"))
    joined = tot.join(top, partition, "left") if partition else tot.crossJoin(top)
    return joined.select(
        *partition,
        (F.try_divide(F.col("_top").cast("double"), F.col("_tot").cast("double")) * 100.0).alias(out),
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the maximum goes to the last bin,
    empty bins appear with 0, and a constant column puts every row in bin 1."""
    stats = values.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = values.crossJoin(F.broadcast(stats)).select(
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(column) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
        ).alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = stats.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_hi"
    ).where(F.col("_lo").isNotNull())
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return spine.join(binned, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
