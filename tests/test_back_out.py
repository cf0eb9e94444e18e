"""Backing out a load that took half a snapshot: what comes back, which keys stay, and what an interruption does."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.versioning import settle
from strata.plans import back_out, customer
from strata.sources.tables import read_table, table_path


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def half_loaded(spark, tiny_dir):
    """Makes folders with a history whose third load saw the odd customers only."""
    snapshots = read_table(spark, tiny_dir, "customer_snapshots")
    batch = sorted(row[0] for row in snapshots.select("process_batch_key").distinct().dropna().collect())[2]
    delivered = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    snapshots.where((F.col("process_batch_key") != batch) | (F.col("customer_id") % 2 != 0)).write.parquet(table_path(delivered, "customer_snapshots"))
    for name in ("people", "process_runs"):
        os.symlink(table_path(tiny_dir, name), table_path(delivered, name))

    def load() -> tuple[str, int]:
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        customer.load_customer_history(spark, delivered, root)
        return root, batch
    return load


def test_a_back_out_restores_history_and_can_be_interrupted(spark, tiny_dir, half_loaded, monkeypatch):
    root, batch = half_loaded()
    old = spark.read.parquet(f"{root}/history").select("version_key", "version_batch_key", "customer_uid").toPandas()
    load = customer.load_snapshots_after

    def stop_after_loading(*args):
        load(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(customer, "load_snapshots_after", stop_after_loading)
        back_out.back_out_loads(spark, tiny_dir, root, batch)
    got = {row.customer_uid: row for row in back_out.back_out_loads(spark, tiny_dir, root, batch).collect()}

    history = spark.read.parquet(f"{root}/history").select(*customer.HISTORY_COLUMNS)
    assert rows(history.drop("version_key")) == rows(customer.customer_history(spark, tiny_dir).drop("version_key"))
    new = history.toPandas()
    replayed = sorted(new[new.version_batch_key >= batch].version_key)
    assert replayed == list(range(old.version_key.max() + 1, old.version_key.max() + 1 + len(replayed)))
    settled = settle(history, customer.CUSTOMER.grain)
    assert rows(spark.read.parquet(f"{root}/settlement").where("version_key is not null").select(*settled.columns)) == rows(settled)

    early = set(old[old.version_batch_key < batch].customer_uid)
    assert got.keys() == set(old.customer_uid) | set(new.customer_uid)
    for uid, row in got.items():
        assert (row.old_entity_key == row.entity_key) == (uid in early)
        assert (row.old_version_ct, row.version_ct) == ((old.customer_uid == uid).sum(), (new.customer_uid == uid).sum())
    assert any(row.falsely_deleted_ind for row in got.values())


def test_a_second_back_out_starts_anew(spark, tiny_dir, half_loaded):
    root, batch = half_loaded()
    first = back_out.back_out_loads(spark, tiny_dir, root, batch).agg(F.max("entity_key")).first()[0]
    again = back_out.back_out_loads(spark, tiny_dir, root, batch).toPandas()
    assert not again.falsely_deleted_ind.any() and (again.old_version_ct == again.version_ct).all() and again.entity_key.max() >= first
