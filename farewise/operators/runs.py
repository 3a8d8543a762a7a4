"""Collection-run log: the stored view, dashboard reads and reconciliation.

A retried run has one row per attempt under the same task id; closing an
attempt writes its end values onto every row of the task that began no
later. Per-task work uses aggregates combined map-side and a segmented scan,
never a self-join or a window holding all attempts of a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewise.operators.ordering import prefix_max, top_k

#: Longest run-log message kept.
MESSAGE_WIDTH = 500

#: Item-count patterns in crawler output: the stats line, then the summary line.
STATS_COUNT = r"item_scraped_count['\"]?\s*[:=]\s*(\d+)"
SUMMARY_COUNT = r"Scraped (\d+) items"


def run_log_view(runs: DataFrame) -> DataFrame:
    """Each attempt row with the end values of the latest attempt that ended
    after it began (started >= its own), else its own values.

    The best closing attempt per (task, start time) is aggregated map-side;
    a running maximum over start times, latest first, within each task
    (``prefix_max``, a segmented scan) gives every start time the best closing
    at or after it; rows take it by an equi-join on (task, start time). No step
    gathers all attempts of a task in one task.
    """
    closing = F.when(F.col("ended").isNotNull(), F.struct(
        F.col("ended"), F.col("log_id"), F.col("status"), F.col("collected"), F.col("errors"),
        F.col("message")))
    per_start = runs.groupBy("task_id", "started").agg(F.max(closing).alias("best"))
    later = prefix_max(per_start, "task_id", [F.col("started").desc()], "best", "src")
    joined = runs.join(later.select("task_id", "started", "src"), ["task_id", "started"], "left")
    src = F.col("src")
    has = src.isNotNull()
    return joined.select(
        "log_id", "task_id", "started",
        F.when(has, src["ended"]).otherwise(F.col("ended")).alias("ended"),
        F.when(has, src["status"]).otherwise(F.col("status")).alias("status"),
        F.when(has, src["collected"]).otherwise(F.col("collected")).alias("collected"),
        "inserted",
        F.when(has, src["errors"]).otherwise(F.col("errors")).alias("errors"),
        F.when(has, F.substring(src["message"], 1, MESSAGE_WIDTH))
        .otherwise(F.col("message")).alias("message"))


def recent_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently started run-log rows with their rank."""
    top = top_k(runs.select("log_id", "task_id", "started", "ended", "status", "collected",
                            "message"),
                [F.col("started").desc_nulls_last(), F.col("log_id").desc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "log_id", "task_id", "started",
                      "ended", "status", "collected", "message").orderBy("rank")


def last_run_banner(runs: DataFrame) -> DataFrame:
    """Exactly one row: the latest run's start, status and count, or a placeholder."""
    latest = runs.agg(F.max(F.struct(F.col("started"), F.col("log_id"), F.col("status"),
                                     F.col("collected"))).alias("r"))
    return latest.select(
        F.col("r.started").alias("started"),
        F.coalesce(F.col("r.status"), F.lit("none")).alias("status"),
        F.coalesce(F.col("r.collected"), F.lit(0)).cast("int").alias("collected"))


def items_in_output(text: Column) -> Column:
    """Collected-item count read from crawler output; 0 when absent."""
    stats = F.regexp_extract(text, STATS_COUNT, 1)
    summary = F.regexp_extract(text, SUMMARY_COUNT, 1)
    found = F.coalesce(F.when(stats != "", stats), F.when(summary != "", summary))
    return F.coalesce(found.try_cast("bigint"), F.lit(0).cast("bigint"))


def run_item_counts(outputs: DataFrame) -> DataFrame:
    """Collected-item count of every captured crawler output."""
    return outputs.select("output_id", "task_id", "attempt",
                          items_in_output(F.col("output")).alias("items"))


def run_reconciliation(runs: DataFrame, outputs: DataFrame, tagged_responses: DataFrame,
                       classified_records: DataFrame) -> DataFrame:
    """Per run id: logged attempts and counts beside what actually landed.

    Every source is reduced to one partial row per run, the partial rows are
    unioned, and a single aggregate by run id combines them (one shuffle of
    per-run rows instead of a chain of outer joins).
    """
    empty_struct_log = F.lit(None).cast("struct<started:timestamp,log_id:bigint,"
                                        "status:string,collected:int>")
    empty_struct_out = F.lit(None).cast("struct<attempt:int,output_id:bigint,items:bigint>")

    def part(df: DataFrame, run_col: str, **cols: Column) -> DataFrame:
        base = {
            "attempts": F.lit(0).cast("bigint"), "latest_log": empty_struct_log,
            "latest_out": empty_struct_out, "responses": F.lit(0).cast("bigint"),
            "bad_responses": F.lit(0).cast("bigint"), "records": F.lit(0).cast("bigint"),
            "accepted": F.lit(0).cast("bigint"),
        }
        base.update(cols)
        return df.groupBy(F.col(run_col).alias("run_id")).agg(
            *[expr.alias(name) for name, expr in base.items()])

    log_part = part(runs, "task_id",
                    attempts=F.count(F.lit(1)),
                    latest_log=F.max(F.struct(F.col("started"), F.col("log_id"),
                                              F.col("status"), F.col("collected"))))
    out_part = part(outputs, "task_id",
                    latest_out=F.max(F.struct(F.col("attempt"), F.col("output_id"),
                                              items_in_output(F.col("output")).alias("items"))))
    resp_part = part(tagged_responses, "run_id",
                     responses=F.count(F.lit(1)),
                     bad_responses=F.count(F.when(F.col("reason").isNotNull(), F.lit(1))))
    per_record = classified_records.groupBy("run_id", "record_id").agg(
        F.max((F.col("status") == "accepted").cast("int")).alias("ok"))
    rec_part = part(per_record, "run_id", records=F.count(F.lit(1)),
                    accepted=F.sum("ok").cast("bigint"))
    union = log_part.unionByName(out_part).unionByName(resp_part).unionByName(rec_part)
    combined = union.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"), F.max("latest_log").alias("l"),
        F.max("latest_out").alias("o"), F.sum("responses").alias("responses"),
        F.sum("bad_responses").alias("bad_responses"), F.sum("records").alias("records"),
        F.sum("accepted").alias("accepted"))
    return combined.select(
        "run_id", F.col("attempts").cast("bigint").alias("attempts"),
        F.col("l.status").alias("status"), F.col("l.collected").alias("logged"),
        F.col("o.items").alias("parsed"),
        F.col("responses").cast("bigint").alias("responses"),
        F.col("bad_responses").cast("bigint").alias("bad_responses"),
        F.col("records").cast("bigint").alias("records"),
        F.col("accepted").cast("bigint").alias("accepted"))


def run_error_totals(runs: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per task: errors logged by its latest attempt plus its quarantined responses."""
    logged = runs.groupBy("task_id").agg(
        F.max(F.struct(F.col("started"), F.col("log_id"), F.col("errors"))).alias("l"))
    bad = quarantine.groupBy(F.col("run_id").alias("task_id")).agg(
        F.count(F.lit(1)).alias("quarantined"))
    joined = logged.join(bad, "task_id", "full")
    return joined.select(
        "task_id", F.col("l.errors").alias("logged_errors"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
        (F.coalesce(F.col("l.errors"), F.lit(0))
         + F.coalesce(F.col("quarantined"), F.lit(0))).cast("bigint").alias("errors_total"))


#: Seconds after which a run without output counts as timed out.
RUN_SECONDS = 600


def close_open_runs(runs: DataFrame, outputs: DataFrame) -> DataFrame:
    """The run log with rows left at ``running`` closed from the captured output.

    The latest output at or after a row's start decides: success with its item
    count, or error with the end of its text. Without one, a row times out once
    the newest output of any run is ten minutes past its start. Outputs are
    reduced to one per open row before they are joined back.
    """
    is_open = F.col("status") == "running"
    opened = runs.where(is_open).select("log_id", "task_id", "started")
    latest = F.max(F.struct("captured_at", "output_id", "exit_code", items_in_output(F.col("output")).alias("items"),
                            F.right("output", F.lit(MESSAGE_WIDTH)).alias("tail")))
    found = (opened.join(outputs, "task_id").where(F.col("captured_at") >= F.col("started"))
             .groupBy("log_id").agg(latest.alias("o")))
    newest = outputs.agg(F.max("captured_at").alias("newest"))  # one row
    limit = F.col("started") + F.expr(f"interval {RUN_SECONDS} seconds")
    success = F.col("o.exit_code") == 0
    items = F.col("o.items").cast("int")
    tail = F.when(F.col("o.tail") != "", F.col("o.tail"))
    done, late = is_open & F.col("o").isNotNull(), is_open & F.col("o").isNull() & (limit < F.col("newest"))

    def closed(name: str, with_output: Column, timed_out: Column) -> Column:
        return F.when(done, with_output).when(late, timed_out).otherwise(F.col(name)).alias(name)

    return runs.join(found, "log_id", "left").join(F.broadcast(newest)).select(
        "log_id", "task_id", "started",
        closed("ended", F.col("o.captured_at"), limit),
        closed("status", F.when(success, "success").otherwise("error"), F.lit("timeout")),
        closed("collected", F.when(success, items).otherwise(0), F.lit(0)),
        "inserted",
        closed("errors", F.when(success, 0).otherwise(1), F.lit(1)),
        closed("message", F.when(success, F.concat(F.lit("crawl finished: "), items, F.lit(" offers collected and stored")))
               .otherwise(F.coalesce(tail, F.lit("unknown error"))), F.lit(f"timed out after {RUN_SECONDS // 60} min")))
