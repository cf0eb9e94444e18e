"""Version lifecycle, key assignment and incremental settlement on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from strata.functions.keys import id_range
from strata.operators.sequence import assign_sequential_keys
from strata.operators.versioning import (Entity, collapse_copies, number_versions, replay_snapshots, settle,
                                         settle_incremental, settle_ranges)
from strata.plans.customer import load_snapshot

ENTITY = Entity("thing", ("uid",), ("val",))
STATE_SCHEMA = ("process_batch_key long, uid string, _conflict boolean, val string, source_uid string, "
                "source_rev_dtm timestamp_ntz, source_rev_actor string")
T0 = dt.datetime(2020, 1, 1)

# Made-up snapshots: A changes, B is deleted and revived, C goes from NULL to the text 'null'.
SNAPSHOTS = [
    (10, "A", "x"), (10, "B", "y"), (10, "C", None),
    (20, "A", "x2"), (20, "C", None),
    (30, "A", "x2"), (30, "C", None),
    (40, "A", "x2"), (40, "B", "y"), (40, "C", "null"),
]


def states(spark, rows=SNAPSHOTS):
    return spark.createDataFrame(
        [(b, u, False, v, "S", T0 + dt.timedelta(days=b), None) for b, u, v in rows], STATE_SCHEMA)


def history_of(spark, rows=SNAPSHOTS):
    versions = number_versions(replay_snapshots(states(spark, rows), ENTITY), ENTITY)
    return versions.withColumn("version_dtm", F.col("source_rev_dtm")).select(*ENTITY.history_columns)


def test_lifecycle_matches_worked_case(spark):
    settled = settle(history_of(spark), ["uid"])
    got = {
        r["version_key"]: (r["uid"], r["val"], r["source_delete_ind"], r["version_batch_key"], r["next_version_key"],
                           r["entity_key"], r["version_index"], r["version_latest_ind"], r["version_current_ind"],
                           r["end_version_batch_key"])
        for r in settled.collect()
    }
    assert got == {
        1000: ("A", "x", False, 10, 1003, 1000, 1, False, False, 19),
        1001: ("B", "y", False, 10, 1004, 1001, 1, False, False, 19),
        1002: ("C", None, False, 10, 1006, 1002, 1, False, False, 39),
        1003: ("A", "x2", False, 20, None, 1000, 2, True, True, None),
        1004: ("B", "y", True, 20, 1005, 1001, 2, False, False, 39),
        1005: ("B", "y", False, 40, None, 1001, 3, True, True, None),
        1006: ("C", "null", False, 40, None, 1002, 2, True, True, None),
    }


def test_tombstone_copies_last_written_version(spark):
    # Made-up rows: the second copy of A changes only its revision time, then A disappears.
    rows = [(1, "A", "x"), (2, "A", "x"), (3, "B", "z")]
    st = states(spark, rows)
    hist = {r["version_key"]: r for r in history_of(spark, rows).collect()}
    tomb = [r for r in hist.values() if r["source_delete_ind"]]
    assert len(tomb) == 1 and tomb[0]["uid"] == "A"
    assert tomb[0]["source_rev_dtm"] == T0 + dt.timedelta(days=1)
    assert st.count() == 3


def test_conflicting_copies_are_skipped_not_deleted(spark):
    # Made-up snapshot rows: batch 2 lists A twice with different values.
    raw = spark.createDataFrame([(1, "A", "x"), (2, "A", "x"), (2, "A", "q"), (3, "A", "x")],
                                "process_batch_key long, uid string, val string")
    collapsed = collapse_copies(raw, ["process_batch_key", "uid"]).select(
        "process_batch_key", "uid", "_conflict", "val", F.lit("S").alias("source_uid"),
        F.lit(T0).cast("timestamp_ntz").alias("source_rev_dtm"), F.lit(None).cast("string").alias("source_rev_actor"))
    events = replay_snapshots(collapsed, ENTITY).filter(F.col("action").isNotNull()).collect()
    assert [(e["version_batch_key"], e["action"]) for e in events] == [(1, "insert")]


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = {r["k"]: r["key"] for r in assign_sequential_keys(df.repartition(3), ["k"], "key", 10).collect()}
    b = {r["k"]: r["key"] for r in assign_sequential_keys(df.repartition(11), ["k"], "key", 10).collect()}
    assert a == b == {k: 10 + k for k in range(5000)}


def test_incremental_load_equals_replay(spark):
    first = [r for r in SNAPSHOTS if r[0] < 40]
    history = history_of(spark, first)
    settled = settle(history, ["uid"])
    start = history.agg(F.max("version_key")).first()[0] + 1
    last = states(spark, [r for r in SNAPSHOTS if r[0] == 40])
    new, _ = load_snapshot(history, settled, last, ENTITY, 40, T0 + dt.timedelta(days=40), start)
    new = new.withColumn("source_rev_dtm", F.col("source_rev_dtm"))
    full = history.unionByName(new.select(*ENTITY.history_columns))
    expected = history_of(spark).drop("version_dtm").collect()
    assert sorted(full.drop("version_dtm").collect()) == sorted(expected)
    resettled = settle_incremental(full, settled, ["uid"], 40)
    assert sorted(resettled.drop("version_dtm").collect()) == sorted(settle(full, ["uid"]).drop("version_dtm").collect())


def test_only_ranges_that_changed_are_settled_again(spark):
    """Made-up versions of 40 keys in four ranges; key 12 gains a version and key 33 loses all."""
    version = lambda key, uid, day: (key, f"{uid}#S", "x", "S", T0, None, False, T0 + dt.timedelta(days=day), day)
    schema = ("version_key long, uid string, val string, source_uid string, source_rev_dtm timestamp_ntz, source_rev_actor string, "
              "source_delete_ind boolean, version_dtm timestamp_ntz, version_batch_key long")
    rows = [version(1000 + i, i, 1) for i in range(40)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/settlement"
    files = lambda: {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{path}/key_range=*/*.parquet")}
    near = id_range("uid", 10)
    settle_ranges(spark.createDataFrame(rows, schema), path, ["uid"], near)
    before = files()
    rows = [row for row in rows if row[1] != "33#S"] + [version(2000, 12, 2)]
    history = spark.createDataFrame(rows, schema)
    got = settle_ranges(history, path, ["uid"], near, spark.createDataFrame([("12#S",), ("33#S",)], "uid string"))
    assert sorted(map(str, got.collect())) == sorted(map(str, settle(history, ["uid"]).collect()))
    kept = {file for file, time in files().items() if before.get(file) == time}
    assert {file.split("key_range=")[1][0] for file in kept} == {"0", "2"}
    assert {file.split("key_range=")[1][0] for file in files().keys() - kept} == {"1", "3"}
    only = history.where("uid <> '12#S'").where(near != 3)
    assert settle_ranges(only, path, ["uid"], near, spark.createDataFrame([("30#S",)], "uid string")).where(near == 3).count() == 0


def test_scoped_diff_never_deletes_another_feeds_rows(spark):
    from strata.operators.versioning import diff_scoped

    # Made-up master rows delivered by two feeds; feed A's new snapshot lacks B's company.
    hist = spark.createDataFrame(
        [(1000, "Acme||A", "S", "A", T0, None, False, T0, 1), (1001, "Bolt||B", "S", "B", T0, None, False, T0, 1)],
        "version_key long, uid string, val string, source_uid string, source_rev_dtm timestamp_ntz, "
        "source_rev_actor string, source_delete_ind boolean, version_dtm timestamp_ntz, version_batch_key long")
    settled = settle(hist, ["uid"])
    feed = spark.createDataFrame([("Cord||A", "S", "A", T0, None)],
                                 "uid string, val string, source_uid string, source_rev_dtm timestamp_ntz, source_rev_actor string")
    got = {(r["uid"], r["action"]) for r in diff_scoped(feed, settled, ["uid"], ["val"], "A").collect()}
    assert got == {("Cord||A", "insert"), ("Acme||A", "delete")}


def test_reloading_a_snapshot_writes_nothing(spark):
    history = history_of(spark)
    settled = settle(history, ["uid"])
    start = history.agg(F.max("version_key")).first()[0] + 1
    again = states(spark, [r for r in SNAPSHOTS if r[0] == 40])
    new, diff = load_snapshot(history, settled, again, ENTITY, 50, T0 + dt.timedelta(days=50), start)
    assert new.count() == 0
    assert {r["action"] for r in diff.collect()} == {"ignore"}


def test_as_of_each_batch_reproduces_that_snapshot(spark, small_dir):
    from strata.operators.temporal import snapshot_as_of
    from strata.plans import customer

    settled = customer.settled_customers(spark, small_dir)
    states = customer.customer_states(spark, small_dir)
    for (batch,) in states.select("process_batch_key").distinct().collect():
        snap = states.filter((F.col("process_batch_key") == batch) & ~F.col("_conflict"))
        skipped = {r[0] for r in states.filter((F.col("process_batch_key") == batch) & F.col("_conflict"))
                   .select("customer_uid").collect()}
        expected = {tuple(r) for r in snap.select("customer_uid", *customer.CUSTOMER.tracked).collect()}
        got = {tuple(r) for r in snapshot_as_of(settled, batch, axis="batch")
               .select("customer_uid", *customer.CUSTOMER.tracked).collect() if r[0] not in skipped}
        assert got == expected, batch
