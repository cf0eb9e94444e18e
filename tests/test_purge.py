"""Purging of old versions from stored history."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from strata.functions.keys import id_range
from strata.operators.versioning import Entity, settle, settle_ranges
from strata.plans import purge
from strata.sources.sinks import append_batch

THING = Entity("thing", ("uid",), ("val",))
SCHEMA = ("version_key long, uid string, val string, source_uid string, source_rev_dtm timestamp_ntz, source_rev_actor string, "
          "source_delete_ind boolean, version_dtm timestamp_ntz, version_batch_key long")


def year(n: int) -> dt.datetime:
    return dt.datetime(n, 1, 1)


def stored_history(spark) -> str:
    """Made-up versions: 1 changes each year, 2 once, 3 is deleted early. All of batch 2010 but 2's version goes by 2013."""
    rows = [(1, "1#S", "a", 2010), (2, "3#S", "c", 2010), (3, "1#S", "b", 2011), (4, "3#S", None, 2011), (5, "1#S", "c", 2012), (6, "2#S", "x", 2012), (7, "2#S", "y", 2015)]
    made = [(key, uid, val, "S", year(batch), None, val is None, year(batch), batch) for key, uid, val, batch in rows]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history = append_batch(spark.createDataFrame(made, SCHEMA), f"{root}/history", "version_batch_key")
    settle_ranges(history, f"{root}/settlement", THING.grain, id_range("uid"))
    return root


def left(spark, root: str) -> list:
    return sorted(row.version_key for row in spark.read.parquet(f"{root}/history").collect())


def test_purged_versions_go_and_durable_keys_follow(spark):
    root = stored_history(spark)
    untouched = {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{root}/history/version_batch_key=201[25]/*.parquet")}
    got = purge.purge_ended(spark, root, THING, id_range("uid"), year(2013))
    assert sorted((r.uid, r.version_key, r.old_entity_key, r.entity_key, r.version_index) for r in got.collect()) == [
        ("1#S", 5, 1, 5, 1), ("2#S", 6, 6, 6, 1), ("2#S", 7, 6, 6, 2), ("3#S", 4, 2, 4, 1)]
    assert left(spark, root) == [4, 5, 6, 7]
    assert all(os.stat(file).st_mtime_ns == time for file, time in untouched.items())
    settled = settle(spark.read.schema(SCHEMA).parquet(f"{root}/history"), THING.grain)
    assert sorted(map(str, got.drop("old_entity_key").select(*settled.columns).collect())) == sorted(map(str, settled.collect()))
    again = purge.purge_ended(spark, root, THING, id_range("uid"), year(2013))
    assert all(r.old_entity_key == r.entity_key for r in again.collect()) and left(spark, root) == [4, 5, 6, 7]


def test_an_interrupted_purge_goes_on_from_its_copy(spark, monkeypatch):
    root = stored_history(spark)
    replace = purge.replace_batches

    def stop_half_way(rows, path, batches):
        replace(rows.limit(0), path, batches)  # the batches are emptied and not filled again
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(purge, "replace_batches", stop_half_way)
        purge.purge_ended(spark, root, THING, id_range("uid"), year(2013))
    assert left(spark, root) == [5, 6, 7]
    got = purge.purge_ended(spark, root, THING, id_range("uid"), year(2013))
    assert left(spark, root) == [4, 5, 6, 7]
    assert {r.uid: r.old_entity_key for r in got.collect()} == {"1#S": 1, "2#S": 6, "3#S": 2}
