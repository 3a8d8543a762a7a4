"""Writers for the observation table and side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_observations(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Append cleaned offers to the observation table partitioned by collection date.

    Rows are range-partitioned on (collected_date, record_id): the sampled
    boundaries split a busy day over as many tasks as its size needs and let
    quiet days share one, so every task writes files for one or a few dates
    and no task holds a whole busy day. Without ``partitions`` the partition
    count is left to adaptive execution. Returns the table read back.
    """
    cols = [F.col("collected_date"), F.col("record_id")]
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    ranged.write.mode("append").partitionBy("collected_date").parquet(path)
    observed = df.sparkSession.read.parquet(path)
    return observed.withColumn("collected_date", F.col("collected_date").cast("date"))


def write_side_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows (rejects, quarantined responses) to a side table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)
