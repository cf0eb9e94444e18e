"""Backing out a customer load that took a wrong snapshot: it and all later loads are removed and run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import id_range
from strata.operators.versioning import settle_ranges
from strata.plans import customer
from strata.plans.purge import replace_batches
from strata.sources.sinks import full_refresh, read_back
from strata.sources.tables import table_exists

BACK_OUTS = "batch long, finished boolean"


def keys_and_counts(history: DataFrame, batch: int) -> DataFrame:
    """Per customer: durable key, number of versions, and whether load ``batch`` wrote it a tombstone."""
    deleted = F.coalesce(F.bool_or(F.col("source_delete_ind") & (F.col("version_batch_key") == batch)), F.lit(False))
    return history.groupBy("customer_uid").agg(F.min("version_key").alias("entity_key"), F.count("*").alias("version_ct"), deleted.alias("deleted"))


def back_out_loads(spark: SparkSession, tables_dir: str, root: str, batch: int) -> DataFrame:
    """Remove what load ``batch`` and all later ones wrote to the history under ``root``, and load their snapshots again.

    Returns every customer's durable key and number of versions before and after, for correcting the marts, and
    whether the load had deleted it by mistake. Replayed versions get new keys, as marts may still hold the old ones.

    What the history held is copied before anything is removed. A back-out that was interrupted goes on from that
    copy, so it gives out the same keys again and compares with the history as it was at first.
    """
    history_path, copy, log = f"{root}/history", f"{root}/back_out/{batch}", f"{root}/back_outs"
    stored = lambda: spark.read.parquet(history_path).select(*customer.HISTORY_COLUMNS)
    noted = spark.read.schema(BACK_OUTS).parquet(log).where(F.col("batch") == batch).collect() if table_exists(spark, log) else []
    if sum(-1 if row.finished else 1 for row in noted) <= 0:
        full_refresh(keys_and_counts(stored(), batch), f"{copy}/before")
        full_refresh(stored().where(F.col("version_batch_key") >= batch).select("version_key", "version_batch_key", "customer_uid"), f"{copy}/removed")
        full_refresh(stored().agg(F.max("version_key").alias("used_key")), f"{copy}/used_key")
        spark.createDataFrame([(batch, False)], BACK_OUTS).write.mode("append").parquet(log)
    before, removed = spark.read.parquet(f"{copy}/before"), spark.read.parquet(f"{copy}/removed")
    used_key = spark.read.parquet(f"{copy}/used_key").first()[0] or 0

    # Loads of an interrupted back-out may have written to batches that held nothing before.
    late = [row[0] for row in stored().where(F.col("version_batch_key") >= batch).select("version_batch_key").distinct().collect()]
    if late:
        replace_batches(stored().limit(0), history_path, late)
    customer.load_snapshots_after(spark, tables_dir, history_path, batch - 1, used_key)

    history = read_back(spark, history_path, stored())
    touched = removed.select("customer_uid").union(history.where(F.col("version_batch_key") >= batch).select("customer_uid"))
    settle_ranges(history, f"{root}/settlement", customer.CUSTOMER.grain, id_range("customer_uid"), touched)
    spark.createDataFrame([(batch, True)], BACK_OUTS).write.mode("append").parquet(log)
    old = before.select("customer_uid", F.col("entity_key").alias("old_entity_key"), F.col("version_ct").alias("old_version_ct"), F.col("deleted").alias("was_deleted"))
    none = F.lit(0).cast("long")
    return old.join(keys_and_counts(history, batch), "customer_uid", "full").select(
        "customer_uid", "old_entity_key", "entity_key", F.coalesce("old_version_ct", none).alias("old_version_ct"), F.coalesce("version_ct", none).alias("version_ct"),
        (F.coalesce("was_deleted", F.lit(False)) & ~F.coalesce("deleted", F.lit(False))).alias("falsely_deleted_ind"))
