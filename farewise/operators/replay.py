"""Order-dependent running mean, reproduced without gathering a group in one task.

The stored destination roll-up updates its mean one observation at a time and
rounds it to cents at every step:
``m <- round_half_up((m * n + p) / (n + 1), 2)``. The rounding makes the
result depend on the order and defeats any parallel (associative) merge, so
each destination's observations must be folded in order. To keep every task
bounded even for a destination holding a large share of all rows:

1. observations get a dense 0-based sequence number within their destination,
   from a range-partitioned sort (per-partition counts give the offsets; no
   one-task window);
2. they are cut into chunks of at most ``chunk_rows`` consecutive observations
   and written partitioned by chunk number;
3. round ``r`` folds chunk ``r`` of every destination in parallel, one group
   (at most ``chunk_rows`` rows, gathered in order and folded with the
   ``aggregate`` higher-order function) per destination, starting from the
   (mean, count) state left by round ``r - 1``; the state has one row per
   destination.

Only the first observations need folding. After ``n`` of them a further price
moves the mean by at most (highest - lowest) / (n + 1); once that is below half a
cent, rounding undoes every step. With prices up to 50,000 this bounds the
rounds at ten, however many observations there are; every task in every
round holds at most ``chunk_rows`` rows. The arithmetic is exact: prices are
whole cents and the half-up division is done on integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewise.session import checkpoint_root, new_work_dir

#: Observations per fold task.
CHUNK_ROWS = 1_000_000

STATE_SCHEMA = "destination string, m_cents long, n long"


def sequence_within(df: DataFrame, key: str, order: list[str],
                    partitions: int | None = None) -> DataFrame:
    """Add ``_seq``: 0-based position of each row within its ``key`` in ``order``."""
    cols = [F.col(key)] + [F.col(c) for c in order]
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    ordered = (ranged.sortWithinPartitions(*cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_cnt"),
                                              F.min("_mid").alias("_first"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", key, "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (ordered.join(offsets, ["_pid", key])
            .withColumn("_seq", F.col("_off") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_first", "_off"))


def _fold_chunk(chunk: DataFrame, state: DataFrame) -> DataFrame:
    """Continue each destination's fold over its next chunk of observations.

    The chunk's observations (at most ``chunk_rows`` per destination) are
    gathered in sequence order and folded with ``aggregate``: exact integer
    cents, half-up division ``(2 * num + den) div (2 * den)`` (prices are
    positive). Counts stay far below the 64-bit limit of ``m * n``.
    """
    gathered = chunk.groupBy("destination").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_seq"), F.col("p_cents")))).alias("obs"))
    start = F.struct(F.coalesce(F.col("m_cents"), F.lit(0).cast("long")).alias("m"),
                     F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))

    def floor_div(a: Column, b: Column) -> Column:
        # exact integer quotient: a - (a mod b) is a multiple of b
        whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
        return (whole / b.cast("decimal(38,0)")).cast("long")

    def step(acc: Column, x: Column) -> Column:
        num = acc["m"] * acc["n"] + x["p_cents"]
        den = acc["n"] + 1
        mean = F.when(acc["n"] == 0, x["p_cents"]).otherwise(floor_div(num * 2 + den, den * 2))
        return F.struct(mean.cast("long").alias("m"), den.cast("long").alias("n"))

    folded = gathered.join(state, "destination", "left").select(
        "destination", F.aggregate("obs", start, step).alias("st"))
    return folded.select("destination", F.col("st.m").alias("m_cents"),
                         F.col("st.n").alias("n"))


def stepwise_mean(cleaned: DataFrame, chunk_rows: int = CHUNK_ROWS,
                  partitions: int | None = None) -> DataFrame:
    """Per destination: count and the step-rounded running mean (decimal(10,2))."""
    spark = cleaned.sparkSession
    obs = cleaned.select("destination", "landed_at", "record_id",
                         (F.col("price") * 100).cast("long").alias("p_cents"))
    totals = obs.groupBy("destination").agg(F.count("*").alias("total"), F.greatest(
        F.lit(1), 2 * (F.max("p_cents") - F.min("p_cents"))).alias("moving"))
    seq = (sequence_within(obs, "destination", ["landed_at", "record_id"], partitions)
           .join(totals.select("destination", "moving"), "destination").where(F.col("_seq") < F.col("moving")).drop("moving"))
    work = new_work_dir(spark, "stepwise_mean")
    (seq.withColumn("chunk", (F.col("_seq") / F.lit(chunk_rows)).cast("long"))
     .write.partitionBy("chunk").parquet(f"{work}/chunks"))
    chunks = spark.read.parquet(f"{work}/chunks")
    rounds = chunks.agg(F.max("chunk")).first()[0]
    state = spark.createDataFrame([], STATE_SCHEMA)
    for r in range(0 if rounds is None else int(rounds) + 1):
        folded = _fold_chunk(chunks.filter(F.col("chunk") == F.lit(r)), state)
        state = folded.unionByName(state.join(folded.select("destination"), "destination",
                                              "left_anti"))
        state.write.parquet(f"{work}/state_{r:06d}")
        state = spark.read.parquet(f"{work}/state_{r:06d}")
    return state.join(totals, "destination").select(
        "destination", F.col("total").alias("n"),
        (F.col("m_cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
        .alias("mean_stepwise"))
