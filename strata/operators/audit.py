"""Load auditing over the run log: run status, process state, extract windows, and the
monitoring checks (recent errors, rejected rows, excessive change, execution counts, silent
processes, duration percentiles).

The run log has one row per run of a process on a channel. Every check is an aggregation
over that table, so it scales with the log and never loops over runs on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = [
    "process_uid", "channel_uid", "completed_process_batch_key", "completed_sequence_val",
    "completed_sequence_dtm", "initiate_dtm", "conclude_dtm",
]
#: Durations beyond this many seconds are reported as unknown.
MAX_DURATION_SEC = 5 * 24 * 3600
FIRST_RUN_DTM = dt.datetime(1900, 1, 1)


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def _epoch_millis(col: F.Column) -> F.Column:
    """Whole milliseconds since 1970 of a zone-less timestamp, truncated."""
    micros = F.timestamp_diff("MICROSECOND", _ts(dt.datetime(1970, 1, 1)), col)
    return F.floor(micros / 1000)


def duration_seconds(begin: str = "initiate_dtm", end: str = "conclude_dtm") -> F.Column:
    """Run duration in seconds with millisecond precision; NULL if a time is missing or the run
    lasted more than five days."""
    ms = _epoch_millis(F.col(end)) - _epoch_millis(F.col(begin))
    sec = (ms.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)")
    return F.when(ms <= MAX_DURATION_SEC * 1000, sec)


def run_status(runs: DataFrame) -> DataFrame:
    """Each run's status and duration.

    ``Started`` while unconcluded; then ``Completed With Exceptions`` (completed with exception
    rows), ``Completed``, or ``Failed`` (flag 0 or unknown). The stored status is ignored.
    """
    completed = F.col("completed_ind") == 1
    status = (
        F.when(F.col("conclude_dtm").isNull(), "Started")
        .when(completed & (F.coalesce(F.col("exception_record_ct"), F.lit(0)) > 0), "Completed With Exceptions")
        .when(completed, "Completed")
        .otherwise("Failed")
    )
    return runs.select("process_batch_key", "process_uid", "channel_uid", status.alias("status"),
                       duration_seconds().alias("duration_sec"))


def process_state(runs: DataFrame) -> DataFrame:
    """Per (process, channel): the latest concluded successful run's end values.

    The latest is the greatest conclude time (NULL lowest), then batch key. Failures never
    advance it. A grouped max over a struct: partial aggregation before the shuffle, so a
    process with very many runs costs one row per task before the exchange.
    """
    best = F.max(F.struct(
        "conclude_dtm", "process_batch_key", "end_sequence_val", "end_sequence_dtm", "initiate_dtm"
    )).alias("b")
    return (
        runs.filter(F.col("completed_ind") == 1)
        .groupBy("process_uid", "channel_uid")
        .agg(best)
        .select(
            "process_uid", "channel_uid",
            F.col("b.process_batch_key").alias("completed_process_batch_key"),
            F.col("b.end_sequence_val").alias("completed_sequence_val"),
            F.col("b.end_sequence_dtm").alias("completed_sequence_dtm"),
            F.col("b.initiate_dtm").alias("initiate_dtm"),
            F.col("b.conclude_dtm").alias("conclude_dtm"),
        )
    )


def next_windows(state: DataFrame, requests: DataFrame, current_dtm=None, current_val=None,
                 incrementing: bool = False) -> DataFrame:
    """Next extract window per request (process, channel, optional limit process and channel).

    Begin is the last completed value (+1 for integers when incrementing); with no state it is
    0 or 1900-01-01 when a current value is given. End is the lesser of the current value and
    the limiting process's completed value, a missing one ignored. The limit channel defaults
    to the request's own channel. Two left joins against the (small) state table.
    """
    s = state.select(
        "process_uid", "channel_uid",
        F.col("completed_process_batch_key").alias("prior_process_batch_key"),
        F.col("completed_sequence_val").alias("_done_val"),
        F.col("completed_sequence_dtm").alias("_done_dtm"),
    )
    lim = state.select(
        F.col("process_uid").alias("limit_process_uid"),
        F.col("channel_uid").alias("_limit_channel"),
        F.col("completed_process_batch_key").alias("limit_process_batch_key"),
        F.col("completed_sequence_val").alias("_lim_val"),
        F.col("completed_sequence_dtm").alias("_lim_dtm"),
    )
    req = requests
    if "limit_process_uid" not in req.columns:
        req = req.withColumn("limit_process_uid", F.lit(None).cast("string"))
    if "limit_channel_uid" not in req.columns:
        req = req.withColumn("limit_channel_uid", F.lit(None).cast("string"))
    req = req.withColumn("_limit_channel", F.coalesce(F.col("limit_channel_uid"), F.col("channel_uid")))
    j = req.join(s, ["process_uid", "channel_uid"], "left").join(lim, ["limit_process_uid", "_limit_channel"], "left")
    cur_dtm = _ts(current_dtm) if current_dtm is not None else F.lit(None).cast("timestamp_ntz")
    cur_val = F.lit(current_val).cast("bigint")
    step = 1 if incrementing else 0
    begin_val = F.coalesce(F.col("_done_val") + step, F.when(cur_val.isNotNull(), F.lit(0).cast("bigint")))
    begin_dtm = F.coalesce(
        F.col("_done_dtm"),
        F.when(cur_dtm.isNotNull(), _ts(FIRST_RUN_DTM)),
    )
    return j.select(
        "process_uid", "channel_uid", "prior_process_batch_key",
        begin_val.alias("begin_val"),
        F.least(cur_val, F.col("_lim_val")).alias("end_val"),
        begin_dtm.alias("begin_dtm"),
        F.least(cur_dtm, F.col("_lim_dtm")).alias("end_dtm"),
        F.when(F.col("limit_process_uid").isNotNull(), F.col("limit_process_batch_key")).alias("limit_process_batch_key"),
    )


def high_water_mark(df: DataFrame, col: str, by=()) -> DataFrame:
    """Greatest value of ``col`` (and row count) per group, taken before an extract."""
    return df.groupBy(*by).agg(F.max(col).alias("high_water_mark"), F.count(F.lit(1)).alias("row_ct"))


def in_window(col: str, now, hours: float) -> F.Column:
    """``col`` lies within [now - hours, now], both ends included."""
    start = _ts(now) - F.make_dt_interval(secs=F.lit(hours * 3600.0))
    return F.col(col).between(start, _ts(now))


def recent_errors(errors: DataFrame, now, hours: float, ts_col: str = "error_dtm") -> DataFrame:
    """Logged errors timed within [now - hours, now]."""
    return errors.filter(in_window(ts_col, now, hours))


def rejected_rows(runs: DataFrame, now, hours: float = 18) -> DataFrame:
    """Exception rows per process over the runs started in the window (NULL counts 0)."""
    return (
        runs.filter(in_window("initiate_dtm", now, hours))
        .groupBy("process_uid")
        .agg(F.sum(F.coalesce(F.col("exception_record_ct"), F.lit(0))).cast("bigint").alias("rejected_ct"))
    )


def excessive_change(runs: DataFrame, ratio: float, hours: float, now) -> DataFrame:
    """Per process: max(0, sum(inserted + updated + revised + advanced - source x ratio)) over
    runs started in the window; missing counters count 0. Exact decimal arithmetic."""
    def c(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(20,0)")

    changed = c("inserted_record_ct") + c("updated_record_ct") + c("revised_record_ct") + c("advanced_version_record_ct")
    term = changed - c("source_record_ct") * F.lit(str(ratio)).cast("decimal(10,4)")
    return (
        runs.filter(in_window("initiate_dtm", now, hours))
        .groupBy("process_uid")
        .agg(F.sum(term).alias("_s"))
        .select("process_uid", F.greatest(F.lit(0).cast("decimal(38,2)"), F.col("_s")).cast("decimal(38,2)").alias("excess"))
    )


def execution_count(runs: DataFrame, hours: float, now) -> DataFrame:
    """Per process: runs started at or after ``now - hours``; 0 when none."""
    start = _ts(now) - F.make_dt_interval(secs=F.lit(hours * 3600.0))
    return runs.groupBy("process_uid").agg(F.count_if(F.col("initiate_dtm") >= start).cast("bigint").alias("run_ct"))


def silent_processes(state: DataFrame, hours: float, now) -> DataFrame:
    """Process channels whose last successful run started before ``now - hours``."""
    start = _ts(now) - F.make_dt_interval(secs=F.lit(hours * 3600.0))
    return state.filter(F.col("initiate_dtm") < start).select("process_uid", "channel_uid", "initiate_dtm")


def run_duration_percentiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of run duration per process.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    process with very many runs needs no sort of its runs.
    """
    d = run_status(runs).filter(F.col("duration_sec").isNotNull()).withColumn("_d", F.col("duration_sec").cast("double"))
    q = F.percentile_approx("_d", [0.5, 0.95], accuracy)
    return d.groupBy("process_uid").agg(F.count(F.lit(1)).alias("run_ct"), q.alias("_q")).select(
        "process_uid", "run_ct", F.col("_q")[0].alias("p50_sec"), F.col("_q")[1].alias("p95_sec")
    )


def load_counts(diff: DataFrame) -> DataFrame:
    """Source, inserted, updated, deleted and unprocessed counts of one load's diff.

    Source counts the compared source rows, so source = inserted + updated + unprocessed.
    """
    a = F.col("action")
    return diff.agg(
        F.count_if(F.col("src").isNotNull()).alias("source_record_ct"),
        F.count_if(a == "insert").alias("inserted_record_ct"),
        F.count_if(a == "update").alias("updated_record_ct"),
        F.count_if(a == "delete").alias("deleted_record_ct"),
        F.count_if(F.col("src").isNotNull() & (a == "ignore")).alias("unprocessed_record_ct"),
    )
