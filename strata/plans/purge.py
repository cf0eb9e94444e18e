"""Purging old versions from insert-only history, and what that does to durable keys.

A durable key is the smallest version key of its grain, so it changes when a grain's first version goes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import id_range
from strata.operators.versioning import Entity, settle_ranges
from strata.plans import customer
from strata.session import new_workspace
from strata.sources.sinks import append_batch, full_refresh, read_back
from strata.sources.tables import table_exists

#: Versions that ended by then are no longer kept.
RETENTION_DATE = dt.datetime(2016, 1, 1)
PURGES = "before timestamp_ntz, finished boolean"


def replace_batches(rows: DataFrame, path: str, batches: list[int]) -> None:
    """Replace whole batches of stored history by ``rows``, also those of which no row is left."""
    append_batch(rows, path, "version_batch_key")
    left = {row[0] for row in rows.select("version_batch_key").distinct().collect()}
    for batch in set(batches) - left:
        rows.drop("version_batch_key").limit(0).write.mode("overwrite").parquet(f"{path}/version_batch_key={batch}")


def purge_ended(spark: SparkSession, root: str, entity: Entity, key_range: Column, before: dt.datetime) -> DataFrame:
    """Remove the versions that ended at or before ``before`` from the history and settlement under ``root``.

    Returns the settlement of what remains with each version's ``old_entity_key``, for re-keying marts. A
    grain's latest version has no end, so every grain stays. Only batches that held a purged version are written
    anew, from a copy made first; a purge that was interrupted goes on from that copy.
    """
    history_path, settlement_path = f"{root}/history", f"{root}/settlement"
    history = spark.read.parquet(history_path).select(*entity.history_columns)
    copy, log = f"{root}/purge/{before:%Y%m%dT%H%M%S%f}", f"{root}/purges"
    noted = spark.read.schema(PURGES).parquet(log).where(F.col("before") == before).collect() if table_exists(spark, log) else []
    interrupted = sum(-1 if row.finished else 1 for row in noted) > 0
    settled = spark.read.parquet(settlement_path).where("version_key IS NOT NULL")
    if not interrupted:
        ended = settled.where(F.col("end_version_dtmx") <= F.lit(before)).select("version_key", "version_batch_key", *entity.grain)
        purged = full_refresh(ended, f"{copy}/purged")
        full_refresh(settled.groupBy(*entity.grain).agg(F.min("entity_key").alias("old_entity_key")), f"{copy}/keys")
        held = history.join(F.broadcast(purged.select("version_batch_key").distinct()), "version_batch_key", "left_semi")
        full_refresh(held.join(purged, "version_key", "left_anti").select(*history.columns), f"{copy}/kept")
        spark.createDataFrame([(before, False)], PURGES).write.mode("append").parquet(log)
    purged = spark.read.parquet(f"{copy}/purged")
    batches = [row[0] for row in purged.select("version_batch_key").distinct().collect()]
    if batches:
        replace_batches(read_back(spark, f"{copy}/kept", history), history_path, batches)
    settled_columns = [c for c in history.columns if c in settled.columns]
    settled = settle_ranges(read_back(spark, history_path, history).select(*settled_columns), settlement_path, entity.grain, key_range, purged)
    spark.createDataFrame([(before, True)], PURGES).write.mode("append").parquet(log)
    return settled.join(spark.read.parquet(f"{copy}/keys"), list(entity.grain))


def purge_customer_history(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Load customer history, purge what ended before the retention date, and show old and new durable keys."""
    root = workspace or new_workspace(spark, "customer")
    customer.load_customer_history(spark, tables_dir, root)
    return purge_ended(spark, root, customer.CUSTOMER, id_range("customer_uid"), RETENTION_DATE).select(
        "version_key", "customer_uid", "old_entity_key", "next_version_key", "entity_key", "version_index", "version_latest_ind",
        "version_current_ind", "end_version_dtmx", "end_version_batch_key")
