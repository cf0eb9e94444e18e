"""Quality checks, extract windows and the scorecard against small worked cases."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators import audit, sequence

D = dt.date(2020, 1, 1)


def ranges(spark, spans):
    rows = [(i, "g", D + dt.timedelta(days=b), None if e is None else D + dt.timedelta(days=e)) for i, (b, e) in enumerate(spans)]
    return spark.createDataFrame(rows, "k long, g string, b date, e date")


CASES = [
    ([(1, 3), (3, 5), (5, None)], 0, 0, 0),
    ([(1, 4), (3, 6), (6, None)], 2, 1, 1),
    ([(1, 9), (3, 5), (9, None)], 1, 1, 1),
    ([(1, 3), (4, None)], 0, 1, 0),
]


def test_extract_windows_worked_cases(spark):
    # Made-up state and requests: one process per case, limited by its own upstream.
    cases = [(None, 100, None, 0, 100), (100, 250, 180, 101, 180), (100, 250, 300, 101, 250),
             (100, None, 180, 101, 180), (None, None, None, None, None)]
    for i, (done, current, upstream, begin, end) in enumerate(cases):
        state_rows = []
        if done is not None:
            state_rows.append(("p", "Primary", 1, done, None, None, None))
        if upstream is not None:
            state_rows.append(("u", "Primary", 2, upstream, None, None, None))
        state = spark.createDataFrame(state_rows, ", ".join(f"{c} {t}" for c, t in zip(
            audit.STATE_COLUMNS, ["string", "string", "long", "long", "timestamp_ntz", "timestamp_ntz", "timestamp_ntz"])))
        req = spark.createDataFrame([("p", "Primary", "u")], "process_uid string, channel_uid string, limit_process_uid string")
        row = audit.next_windows(state, req, current_val=current, incrementing=True).first()
        assert (row["begin_val"], row["end_val"]) == (begin, end), i


def test_duration_is_null_beyond_five_days(spark):
    runs = spark.createDataFrame(
        [(1, "p", "c", 1, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 0, 0, 1, 999999), 0),
         (2, "p", "c", 1, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 7), 0)],
        "process_batch_key long, process_uid string, channel_uid string, completed_ind int, initiate_dtm timestamp_ntz, "
        "conclude_dtm timestamp_ntz, exception_record_ct long")
    got = {r["process_batch_key"]: r["duration_sec"] for r in audit.run_status(runs).collect()}
    assert float(got[1]) == 1.999 and got[2] is None
