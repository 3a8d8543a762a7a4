"""Intermediate tables in the shared folder, and bounded Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewise.session import new_work_dir

#: Bytes of column data that Spark hands a Python worker at once.
BATCH_BYTES = 2 << 20


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage so that a lost executor repeats one step only, and
    gives Spark the true size of the table when it plans the joins after it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, since rows may hold very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
