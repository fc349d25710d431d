"""Global positions without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.session import shared_work_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add a dense 1-based position following a total order over all rows.

    The rows are range-partitioned and sorted by a distributed sort; each
    partition numbers its rows locally and adds the number of rows in the
    partitions before it.  The sorted data is checkpointed to the shared work
    folder first, so the per-partition counts and the local numbers come from
    the same physical partitions (and the job survives lost executors).
    ``order`` must end in a unique key so the order is total.  ``kind`` is the
    type of the position; more than 2,147,483,647 rows need ``long``.
    """
    shared_work_dir(df.sparkSession)
    part = "_pos_part"
    row_id = "_pos_row_id"
    ordered = (
        df.orderBy(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(row_id, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("_pos_n"))
    # one row per partition: the cumulative sum runs over the partition count, not the data
    offsets = sizes.select(
        part,
        F.coalesce(
            F.sum("_pos_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_pos_offset"),
    )
    # the row id holds the partition index in its upper bits and the row's index within
    # the sorted partition in its lower 33 bits, so the local number needs no shuffle
    local = F.col(row_id) - F.shiftleft(F.col(part).cast("long"), 33) + 1
    return (
        ordered.join(F.broadcast(offsets), part)
        .withColumn(name, (F.col("_pos_offset") + local).cast(kind))
        .drop(part, row_id, "_pos_offset")
    )


def with_total_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come before each row in a total order.

    As in ``with_position``, a distributed sort divides the rows into ranges;
    each range adds up its own rows and starts from the sum of those before it.
    """
    shared_work_dir(df.sparkSession)
    part, row_id = "_sum_part", "_sum_row_id"
    ordered = (
        df.orderBy(*order)
        .withColumn(part, F.spark_partition_id())
        .withColumn(row_id, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = (Window.unboundedPreceding, -1)
    # one row per range
    starts = ordered.groupBy(part).agg(F.sum(value).alias("_sum")).select(
        part, F.sum("_sum").over(Window.orderBy(part).rowsBetween(*before)).alias("_start")
    )
    local = F.sum(value).over(Window.partitionBy(part).orderBy(row_id).rowsBetween(*before))
    return (
        ordered.withColumn("_local", local)
        .join(F.broadcast(starts), part)
        .withColumn(name, F.coalesce("_start", F.lit(0)) + F.coalesce("_local", F.lit(0)))
        .drop(part, row_id, "_local", "_start")
    )


def running_count_within(df: DataFrame, group: str, order_col: str, name: str) -> DataFrame:
    """1-based count of rows up to and including each row within its group.

    Works for groups of any size: the position is global (see
    ``with_position``) and each group's first position is subtracted, so one
    very large group is still numbered by many tasks.
    """
    positioned = with_position(df, [F.col(group), F.col(order_col)], "_global_pos", "long")
    firsts = positioned.groupBy(group).agg(F.min("_global_pos").alias("_first_pos"))
    return (
        positioned.join(firsts, group)
        .withColumn(name, (F.col("_global_pos") - F.col("_first_pos") + 1).cast("int"))
        .drop("_global_pos", "_first_pos")
    )
