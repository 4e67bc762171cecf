"""Gapless surrogate keys in a given order, computed in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_id(table: DataFrame, column: str = "id") -> int:
    """The table's next free id: ``max(id) + 1``, or 1 for an empty table."""
    top = table.agg(F.max(column)).first()[0]
    return int(top or 0) + 1


def value_buckets(df: DataFrame, column: str, num_buckets: int) -> Column:
    """A bucket number from ``column``'s value: ranges that hold about as many rows each.

    The limits come from a quantile sketch, so values far from all others
    leave the buckets even.  They are fixed once, and a row's bucket depends
    on its value alone, so every consumer of a plan sees the same bucket
    however the plan is partitioned or re-run.  Buckets are ordered like the
    values; nulls are in the first.
    """
    shares = [i / num_buckets for i in range(1, num_buckets)]
    found = df.agg(F.percentile_approx(F.col(column).cast("bigint"), shares, 10 * num_buckets)).first()[0] if shares else None
    limits = sorted(set(found or ()))
    if not limits:
        return F.lit(0).cast("bigint")
    at = F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(limits).bit_length()))]
    # A binary search for the number of limits below the value.
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: F.when(
        F.get(at, low + step - 1) < F.col(column), low + step).otherwise(low)).cast("bigint")


def default_buckets(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_ids(df: DataFrame, order_by, start, id_col: str = "id",
               num_partitions: int | None = None, bucket: Column | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order_by`` order.

    ``order_by`` must be unique per row and its first column integral.  Rows
    fall into buckets by ranges of the first column; each bucket numbers its
    rows with a window, the bucket sizes' running sums (one row per bucket, a
    bounded broadcast) give each bucket its first id.  No step gathers the
    rows into one task, and the result does not depend on partitioning.
    Where parts of one table are numbered again and again, ``bucket`` takes the
    ``value_buckets`` of the whole table, which are then looked for only once.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    if bucket is None:
        bucket = value_buckets(df, order_by[0], num_partitions or default_buckets(df))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    tagged = df.withColumn("_bucket", bucket)
    numbered = tagged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by)) - 1)
    sizes = tagged.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, start_col + F.coalesce("_offset", F.lit(0)) + F.col("_pos"))
            .drop("_bucket", "_pos", "_offset"))


def number_within(df: DataFrame, group_cols, order_col: str, out: str,
                  num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: each row's rank (from 1) by ``order_col`` within its group.

    A group holding a large share of the rows is not ranked in one task:
    rows are also split by value ranges of ``order_col``; each (group,
    range) is numbered on its own and offset by the sizes of the group's
    earlier ranges (at most ``num_buckets`` rows per group).
    """
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    n = num_buckets or default_buckets(df)
    tagged = df.withColumn("_bucket", value_buckets(df, order_col, n))
    numbered = tagged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)))
    sizes = tagged.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        *group_cols, "_bucket",
        F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_bucket")
                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    return (numbered.join(offsets, [*group_cols, "_bucket"])
            .withColumn(out, (F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("int"))
            .drop("_bucket", "_pos", "_offset"))
