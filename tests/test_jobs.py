"""Jobs without reference SQL, checked by brute force in Python, by tolerance, or by their
restart behaviour; and plan checks for the core jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.functions.keys import legacy_fingerprint
from strata.plans import customer, nightly, temporal
from strata.streaming import jobs as streams


def test_legacy_fingerprint_example(spark):
    df = spark.createDataFrame([("Acme", "1", "Acme", None)], "a string, b string, c string, d string")
    assert df.select(legacy_fingerprint("a", "b", "c", "d")).first()[0] == "0C83574ABE4AE2EA3DCA32714B95477A5CA533C4"


def test_fingerprints_match_python_hash(spark, small_dir):
    got = {(r[0], r[1], r[2]) for r in temporal.customer_row_fingerprints(spark, small_dir).collect()}
    snaps = pd.read_parquet(os.path.join(small_dir, "customer_snapshots.parquet"))
    expected = set()
    for r in snaps.itertuples():
        text = "".join("null" if pd.isna(v) else v for v in (r.customer_name, r.phone_number, r.website_url,
                                                            r.delivery_address_line2))
        expected.add((r.process_batch_key, r.customer_id, hashlib.sha1(text.encode("utf-16-le")).hexdigest().upper()))
    assert got == expected


def replay_order_edits(log: pd.DataFrame):
    """Python statement of the streaming order history: per order, edits in batch then edit
    order, those without a batch last; later edits changing the customer or order date make versions."""
    out = []
    for oid, grp in log.sort_values(["process_batch_key", "last_edited_when"], kind="stable", na_position="last").groupby("order_id", sort=False):
        rev, vals = None, None
        for r in grp.itertuples():
            if rev is not None and r.last_edited_when <= rev:
                continue
            v = (r.customer_id, r.order_date)
            if v != vals:
                out.append((f"{oid}#WWI", f"{r.customer_id}#WWI", r.order_date, pd.Timestamp(r.last_edited_when)))
                rev, vals = r.last_edited_when, v
    return sorted(out)


def test_stream_history_matches_python_replay(spark, tiny_dir):
    got = streams.stream_sales_order_history(spark, tiny_dir).collect()
    expected = replay_order_edits(pd.read_parquet(os.path.join(tiny_dir, "order_log.parquet")))
    assert sorted((r["sales_order_uid"], r["customer_uid"], r["sales_order_date"], pd.Timestamp(r["source_rev_dtm"]))
                  for r in got) == expected
    keys = sorted((r["sales_order_uid"], r["source_rev_dtm"], r["version_key"]) for r in got)
    assert len({k for *_, k in keys}) == len(keys)


def test_stream_restart_loses_and_doubles_nothing(spark, tiny_dir):
    workspace = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streams.stream_staged_order_lines(spark, tiny_dir, workspace=workspace).count()
    again = streams.stream_staged_order_lines(spark, tiny_dir, workspace=workspace).count()
    assert first == again > 0


@pytest.mark.parametrize("table, run, stored", [
    ("order_line_log", streams.stream_staged_order_lines, "view"),
    ("process_runs", streams.stream_process_state, "state"),
    ("order_log", streams.stream_sales_order_history, "edits"),
])
def test_small_files_share_a_micro_batch(spark, tiny_dir, table, run, stored):
    folder, workspace = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    os.symlink(os.path.join(tiny_dir, "people.parquet"), os.path.join(folder, "people.parquet"))
    spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(4).write.parquet(f"{folder}/{table}.parquet")
    got, expected = (sorted(map(str, df.drop("version_key").collect())) for df in (run(spark, folder, workspace), run(spark, tiny_dir)))
    assert got == expected
    assert [name for name in os.listdir(f"{workspace}/{stored}") if name.startswith("_epoch")] == ["_epoch=0"]
    assert not os.path.exists(f"{workspace}/checkpoint/state")


def test_nightly_cycle_resumes_after_partial_run(spark, tiny_dir):
    workspace = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["step"]: r["started_dtm"] for r in
             nightly.run_cycle(spark, tiny_dir, workspace, only={"staged_people", "customer_history"}).collect()}
    full = {r["step"]: r["started_dtm"] for r in nightly.run_cycle(spark, tiny_dir, workspace).collect()}
    assert set(first) == {"staged_people", "customer_history"}
    assert len(full) == len(nightly._steps(spark, tiny_dir, workspace))
    assert all(full[s] == first[s] for s in first)


def test_current_view_equals_last_snapshot(spark, small_dir):
    current = {(r["customer_uid"], r["customer_legal_name"]) for r in customer.customer_current_view(spark, small_dir).collect()}
    states = customer.customer_states(spark, small_dir)
    last = states.agg(F.max("process_batch_key")).first()[0]
    snap = {(r["customer_uid"], r["customer_legal_name"]) for r in
            states.filter((F.col("process_batch_key") == last) & ~F.col("_conflict")).collect()}
    skipped = {r["customer_uid"] for r in states.filter((F.col("process_batch_key") == last) & F.col("_conflict")).collect()}
    assert {c for c in current if c[0] not in skipped} == snap


def test_incremental_snapshot_loads_equal_backfill(spark, small_dir):
    from pyspark.sql import functions as F

    from strata.operators.versioning import attach_load_times, number_versions, replay_snapshots
    from strata.sources.sinks import append_batch

    full = {tuple(r) for r in customer.customer_history(spark, small_dir).collect()}
    states = customer.customer_states(spark, small_dir)
    batches = sorted(r[0] for r in states.select("process_batch_key").distinct().collect())
    first = replay_snapshots(states.filter(F.col("process_batch_key") <= batches[4]), customer.CUSTOMER)
    runs = spark.read.parquet(os.path.join(small_dir, "process_runs.parquet"))
    first = attach_load_times(number_versions(first, customer.CUSTOMER), runs).select(*customer.HISTORY_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    append_batch(first, path, "version_batch_key")
    added = customer.load_new_snapshots(spark, small_dir, path).count()
    both = {tuple(r) for r in spark.read.parquet(path).select(*customer.HISTORY_COLUMNS).collect()}
    assert added > 0 and both == full


def test_second_night_adds_no_versions(spark, tiny_dir):
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    night = ["customer_history", "sales_order_history"]
    first = {r["step"]: r["row_ct"] for r in nightly.run_cycle(
        spark, tiny_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"), only=set(night), warehouse=warehouse).collect()}
    second = {r["step"]: r["row_ct"] for r in nightly.run_cycle(
        spark, tiny_dir, tempfile.mkdtemp(prefix="run-", dir="/tmp"), only=set(night), warehouse=warehouse).collect()}
    assert all(first[s] > 0 for s in night) and all(second[s] == 0 for s in night)
