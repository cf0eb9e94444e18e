"""The load run log: one row per run of a process on a channel, plus an error log.

Rows are only ever added, each with the time it was recorded; the newest row of a run (named by batch,
process and channel) counts. So concluding or retrying a run replaces its own row only, and a backfill
of many loads writes few files. Process state is a
query over this table (:func:`strata.operators.audit.process_state`), so only a concluded
successful run ever advances it.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import table_exists

RUN_SCHEMA = (
    "process_batch_key long, process_uid string, channel_uid string, status string, completed_ind smallint, "
    "initiate_dtm timestamp_ntz, conclude_dtm timestamp_ntz, source_record_ct long, inserted_record_ct long, "
    "updated_record_ct long, deleted_record_ct long, unprocessed_record_ct long, exception_record_ct long, "
    "begin_sequence_dtm timestamp_ntz, current_sequence_dtm timestamp_ntz, end_sequence_dtm timestamp_ntz, "
    "begin_sequence_val long, current_sequence_val long, end_sequence_val long, prior_process_batch_key long"
)
ERROR_SCHEMA = (
    "process_batch_key long, error_type_cd string, error_scope string, error_number int, error_message string, "
    "error_dtm timestamp_ntz, comments string"
)
#: What names a run: processes that share a log may use the same batch key.
RUN_KEY = ["process_batch_key", "process_uid", "channel_uid"]
COUNTERS = ["source_record_ct", "inserted_record_ct", "updated_record_ct", "deleted_record_ct",
            "unprocessed_record_ct", "exception_record_ct"]


class RunLog:
    """Append-only run and error logs under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def runs_path(self) -> str:
        """Where older logs kept each run in a partition of its own."""
        return f"{self.path}/runs"

    @property
    def entries_path(self) -> str:
        return f"{self.path}/run_entries"

    @property
    def errors_path(self) -> str:
        return f"{self.path}/errors"

    def _write_run(self, row: dict) -> None:
        names = [f.split()[0] for f in RUN_SCHEMA.split(", ")]
        self._add(self.spark.createDataFrame([tuple(row.get(n) for n in names)], RUN_SCHEMA))

    def _add(self, rows: DataFrame) -> None:
        rows.withColumn("recorded", F.lit(time.time_ns())).write.mode("append").parquet(self.entries_path)

    def register(self, batch_key: int, process_uid: str, channel_uid: str = "Primary", initiate_dtm=None,
                 **values) -> dict:
        """Record a started run with its window values; returns the row."""
        row = {"process_batch_key": batch_key, "process_uid": process_uid, "channel_uid": channel_uid,
               "status": "Started", "completed_ind": None, "initiate_dtm": initiate_dtm or dt.datetime.now(), **values}
        self._write_run(row)
        return row

    def conclude(self, row: dict, completed: bool, conclude_dtm=None, **values) -> dict:
        """Rewrite a run's row as concluded, with its counters and end values."""
        done = dict(row)
        done.update(values)
        done["completed_ind"] = 1 if completed else 0
        exceptions = done.get("exception_record_ct") or 0
        done["status"] = ("Completed With Exceptions" if exceptions else "Completed") if completed else "Failed"
        done["conclude_dtm"] = conclude_dtm or dt.datetime.now()
        self._write_run(done)
        return done

    @contextmanager
    def recorded(self, process_uid: str, *other_logs: DataFrame, channel_uid: str = "Primary") -> Iterator[dict]:
        """Register a run under the next free batch key, and conclude it when the block ends.

        The block puts the run's counters into the dict that it gets; counters it leaves out are 0. If it
        fails, the run is concluded as failed, its error is logged, and the error goes on to the caller.
        """
        run, counts = self.register(self.next_batch_key(*other_logs), process_uid, channel_uid), dict.fromkeys(COUNTERS, 0)
        try:
            yield counts
        except Exception as error:
            self.log_error(run["process_batch_key"], str(error), scope=process_uid)
            self.conclude(run, False)
            raise
        self.conclude(run, True, **counts)

    @contextmanager
    def recorded_loads(self, process_uid: str, batches: DataFrame, channel_uid: str = "Primary") -> Iterator[dict]:
        """As :meth:`recorded`, for a backfill: one run for each ``process_batch_key`` of ``batches``.

        The block puts a table of ``process_batch_key`` and counters into its dict under ``counts``. If it
        fails, all its runs are concluded as failed.
        """
        keys = self.spark.createDataFrame([(row[0],) for row in batches.select("process_batch_key").distinct().collect()], "process_batch_key long")
        about = {"process_uid": F.lit(process_uid), "channel_uid": F.lit(channel_uid), "initiate_dtm": F.lit(dt.datetime.now())}
        self.record_runs(keys.withColumns({**about, "status": F.lit("Started")}))
        try:
            yield (result := {})
        except Exception as error:
            self.record_runs(keys.withColumns({**about, "status": F.lit("Failed"), "completed_ind": F.lit(0), "conclude_dtm": F.lit(dt.datetime.now())}))
            self.log_error(keys.agg(F.max("process_batch_key")).first()[0] or 0, str(error), scope=process_uid)
            raise
        counts = result["counts"]
        rejected = F.col("exception_record_ct") > 0 if "exception_record_ct" in counts.columns else F.lit(False)
        self.record_runs(counts.withColumns({
            **about, "status": F.when(rejected, "Completed With Exceptions").otherwise("Completed"), "completed_ind": F.lit(1), "conclude_dtm": F.lit(dt.datetime.now())}))

    def record_runs(self, runs: DataFrame) -> DataFrame:
        """Record many concluded runs at once (one row per run; missing run-log columns
        are NULL), as a backfill that replays many loads does. A rerun replaces its own rows."""
        names = [f.split()[0] for f in RUN_SCHEMA.split(", ")]
        types = {f.split()[0]: f.split()[1] for f in RUN_SCHEMA.split(", ")}
        rows = runs.select(*[F.col(n).cast(types[n]) if n in runs.columns else F.lit(None).cast(types[n]).alias(n)
                             for n in names])
        self._add(rows)
        return self.runs()

    def log_error(self, batch_key: int, message: str, error_type: str = "ERROR", scope: str | None = None) -> None:
        """Append one error row for a run."""
        df = self.spark.createDataFrame(
            [(batch_key, error_type, scope, None, message, dt.datetime.now(), None)], ERROR_SCHEMA)
        df.write.mode("append").parquet(self.errors_path)

    def runs(self) -> DataFrame:
        """All logged runs."""
        schema = f"{RUN_SCHEMA}, recorded long"
        tables = [self.spark.read.schema(schema).parquet(path) for path in (self.runs_path, self.entries_path) if table_exists(self.spark, path)]
        if not tables:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        names = [f.split()[0] for f in RUN_SCHEMA.split(", ")]
        entries = reduce(DataFrame.unionByName, tables).fillna(0, ["recorded"])
        newest = F.max_by(F.struct(*[n for n in names if n not in RUN_KEY]), "recorded").alias("run")
        return entries.groupBy(*RUN_KEY).agg(newest).select(*RUN_KEY, "run.*").select(*names)

    def unfinished_batch_key(self, process_uid: str, channel_uid: str) -> int | None:
        """The batch key of the process channel's latest run, if that run failed or never concluded."""
        own = self.runs().filter((F.col("process_uid") == process_uid) & (F.col("channel_uid") == channel_uid))
        last = own.orderBy(F.desc("process_batch_key")).select("process_batch_key", "completed_ind").first()
        return last[0] if last and last[1] != 1 else None

    def next_batch_key(self, *other_logs: DataFrame) -> int:
        """One more than the greatest batch key in this log and any given run logs."""
        keys = [self.runs().agg(F.max("process_batch_key")).first()[0]]
        keys += [o.agg(F.max("process_batch_key")).first()[0] for o in other_logs]
        return max([k for k in keys if k is not None], default=0) + 1
