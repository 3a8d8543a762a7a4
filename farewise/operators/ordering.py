"""Ordering helpers: explicit null placement, ranks and distributed positions.

Spark sorts nulls first ascending; the dashboards expect nulls last ascending
and first descending, so every sort key here states its null placement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewise.session import checkpoint_root


def asc(name: str | Column) -> Column:
    col = F.col(name) if isinstance(name, str) else name
    return col.asc_nulls_last()


def desc(name: str | Column) -> Column:
    col = F.col(name) if isinstance(name, str) else name
    return col.desc_nulls_first()


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Ordinal 1.. over a result whose size is bounded by its grouping keys.

    Used only on aggregated outputs (one row per destination, continent,
    carrier, collection date or stops value) or on a top-k already cut by
    ``limit``; those are small at any data size, so one ordered window is
    cheaper than a distributed sort.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their ordinal (TakeOrderedAndProject)."""
    return rank_small(df.orderBy(*order).limit(k), order, name)


def with_position(df: DataFrame, order: list[Column], name: str, start: Column | int = 1,
                  partitions: int | None = None) -> DataFrame:
    """Dense positions start, start+1, ... in ``order`` without a one-task window.

    The rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then gives each row its index inside its partition, and a per-partition
    row count (one row per partition, so its size is bounded by the partition
    count and safe to broadcast) turns that into a global offset. The sorted
    frame is checkpointed to the shared folder first so both passes see the
    same partitions even when executors are lost and tasks rerun.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    sorted_df = (ranged.sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    base = start if isinstance(start, Column) else F.lit(start)
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (base + F.coalesce(F.col("_off"), F.lit(0)) + within).cast("long"))
            .drop("_pid", "_mid", "_off"))


def prefix_max(df: DataFrame, key: str, order: list[Column], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Running maximum of ``value`` within each ``key``, in ``order`` (current row included).

    A segmented scan that never gathers a key in one task: rows are
    range-partitioned on (key, order) and checkpointed (so both passes see the
    same partitions); each (partition, key) slice, bounded by the partition
    size, takes its own running maximum; the maximum of the slices of the same
    key in earlier partitions (one summary row per slice) is carried in.
    ``df`` must have one row per (key, order) value.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(key), *order]
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    ordered = (ranged.withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    within = (Window.partitionBy("_pid", key).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ordered.withColumn("_run", F.max(value).over(within))
    summary = ordered.groupBy("_pid", key).agg(F.max(value).alias("_part"))
    earlier = (Window.partitionBy(key).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select("_pid", key, F.max("_part").over(earlier).alias("_carry"))
    return (running.join(carry, ["_pid", key])
            .withColumn(name, F.greatest(F.col("_run"), F.col("_carry")))
            .drop("_pid", "_run", "_carry"))
