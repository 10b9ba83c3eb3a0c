"""Dense 1..n row numbers over a global order without a single-task window.

``row_number()`` over a window with no (or a coarse) partition key sorts the
whole group in one task. ``global_row_number`` instead range-partitions the
rows on the ordering, sorts each partition, counts rows per (partition, group)
and turns those counts into offsets; the offsets table has one row per
partition and group, so it is small and is broadcast. The sorted rows are
written once with a reliable checkpoint (to ``spark.checkpoint.dir``), so the
counts and the numbering read identical partitions. Every step is
distributed and the result is deterministic given a total order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root


def global_row_number(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rn",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group under ``order``.

    ``order`` must be a total order (end it with a unique key) for stable results.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    sorted_rows = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # counts and rows must see the very same partitions: materialise them once
    checkpoint_root(spark)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    per_part = sorted_rows.groupBy(*group_cols, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *group_cols, "_pid", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # group columns must be non-null: they are join keys here
    joined = sorted_rows.join(F.broadcast(offsets), [*group_cols, "_pid"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_mid", "_first", "_offset")


def next_in_group(df: DataFrame, group_cols: list[str], order_col: str, value_col: str, name: str = "next",
                  bucket_width: int = 4096) -> DataFrame:
    """Add ``name``: ``value_col`` of the next row of the same group in ``order_col`` order.

    A plain ``lead`` over the group sorts a whole group in one task. Here the
    order key is cut into buckets of ``bucket_width`` consecutive values; with a
    unique order key each (group, bucket) window holds at most ``bucket_width``
    rows. The last row of a bucket takes the first row of the group's next
    non-empty bucket, from a per-bucket table (one row per bucket) windowed by
    group. Null group values form their own group, as in a window.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    with_local = bucketed.withColumn("_local_next", F.lead(value_col).over(local))
    firsts = bucketed.groupBy(*group_cols, "_bucket").agg(F.min_by(value_col, order_col).alias("_first"))
    following = firsts.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_bucket").alias("_g_bucket"),
        F.lead("_first").over(Window.partitionBy(*group_cols).orderBy("_bucket")).alias("_next_first"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols] + [F.col("_bucket") == F.col("_g_bucket")]
    joined = with_local.join(following, cond, "left")
    return joined.withColumn(name, F.coalesce("_local_next", "_next_first")).drop(
        "_bucket", "_local_next", "_next_first", "_g_bucket", *[f"_g_{c}" for c in group_cols])
