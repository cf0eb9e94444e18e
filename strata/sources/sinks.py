"""Writing warehouse tables: full refresh, batch append, insert-missing seeding and upsert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import new_table_path
from strata.sources.tables import table_exists

BATCHES_PER_FOLDER = 10_000


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` and return it as stored.

    Nothing of an earlier copy survives; running it twice with the same input leaves the
    same table.
    """
    df.write.mode("overwrite").parquet(path)
    return read_back(df.sparkSession, path, df)


def counted_refresh(df: DataFrame, path: str, counts: dict) -> DataFrame:
    """:func:`full_refresh` that puts the number of rows into a run's ``counts``, taken while they are written."""
    seen = Observation()
    stored = full_refresh(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    counts["source_record_ct"] = counts["inserted_record_ct"] = seen.get["rows"]
    return stored


def append_batch(df: DataFrame, path: str, batch_col: str = "process_batch_key", gather: bool = True) -> DataFrame:
    """Append rows to a table partitioned by batch; a retry replaces its own batches only.

    Dynamic partition overwrite rewrites exactly the partitions present in ``df``, so
    re-running a batch never doubles it and other batches are untouched. A rebalance on the
    batch key lets adaptive execution gather small batches into few files and split a large
    batch over several writers. That shuffles all rows; without ``gather`` each task writes its rows as they lie,
    which suits one batch that fills its tasks.
    """
    (
        (df.hint("rebalance", batch_col) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )
    return read_back(df.sparkSession, path, df)


def replace_batches(df: DataFrame, path: str, batch_col: str = "process_batch_key", split_by: tuple = ()) -> DataFrame:
    """As :func:`append_batch`, for tables that take many batches at once.

    A folder holds a range of ``BATCHES_PER_FOLDER`` batch keys (of each value of ``split_by``), so files grow with the
    rows and not with the number of batches. Other batches of a range that is written again are copied along.
    """
    spark, folders = df.sparkSession, [*split_by, "batch_range"]
    ranged = df.withColumn("batch_range", F.floor(F.col(batch_col) / BATCHES_PER_FOLDER).cast("long"))
    if table_exists(spark, path):
        ranged = full_refresh(ranged, new_table_path(spark, "batches"))
        again = ranged.select(F.col(batch_col).alias("_batch"), "batch_range").distinct()
        held = spark.read.schema(ranged.schema).parquet(path).select(*ranged.columns)
        ranges = again.select(F.col("batch_range").alias("_range")).distinct()
        held = held.join(F.broadcast(ranges), F.col("batch_range").eqNullSafe(F.col("_range")), "left_semi")
        others = held.join(F.broadcast(again.select("_batch")), F.col(batch_col).eqNullSafe(F.col("_batch")), "left_anti")
        ranged = ranged.unionByName(full_refresh(others, new_table_path(spark, "other_batches")))
    (ranged.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).parquet(path))
    return read_back(spark, path, df)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written from ``like`` with the same schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def insert_missing(target: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """Target rows unchanged plus incoming rows whose key the target lacks; never updates."""
    fresh = incoming.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, incoming: DataFrame, keys, update_cols, when=None) -> DataFrame:
    """Insert new keys; on a match update only ``update_cols``, and only where ``when`` holds.

    ``when`` is a function of the two sides' columns ``t.<col>`` and ``s.<col>`` returning a
    boolean Column. A full outer join on the keys: one shuffle per side.
    """
    keys = list(keys)
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = incoming.select(*[F.col(c).alias(f"s_{c}") for c in target.columns], F.lit(True).alias("_in_s"))
    cond = reduce(lambda a, b: a & b, [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys])
    j = t.join(s, cond, "full")
    matched = F.col("_in_t").isNotNull() & F.col("_in_s").isNotNull()
    guard = matched & (when(lambda c: F.col(f"t_{c}"), lambda c: F.col(f"s_{c}")) if when else F.lit(True))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_t").isNull() | guard, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t").isNull(), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return j.select(*out)
