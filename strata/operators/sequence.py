"""Ordered surrogate keys and running counts over a whole table, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import new_table_path


def assign_sequential_keys(df: DataFrame, order_cols, key_col: str = "version_key", start: int = 1000, in_ranges: bool = False) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_cols`` (which must be unique).

    The rows are range-partitioned and sorted on the order columns and written once to the
    shared folder with their partition id and position, which cuts the lineage and fixes the
    numbering even if an executor is lost later. Each partition's row count is aggregated
    (one small row per partition), turned into cumulative offsets, and broadcast back. No
    step puts all rows into one task, and a retry yields the same keys because the order
    is total. ``in_ranges`` says that ``df`` comes range-partitioned on the order columns, so it isn't shuffled again.
    """
    spark = df.sparkSession
    cols = list(df.columns)
    ordered = (df if in_ranges else df.repartitionByRange(*order_cols)).sortWithinPartitions(*order_cols)
    path = new_table_path(spark, "sequenced")
    ordered.select(
        *cols,
        F.spark_partition_id().alias("_seq_pid"),
        F.monotonically_increasing_id().alias("_seq_pos"),
    ).write.parquet(path)
    staged = spark.read.parquet(path)
    counts = staged.groupBy("_seq_pid").agg(F.count(F.lit(1)).alias("_seq_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_seq_pid"]):
        offsets.append((int(row["_seq_pid"]), running))
        running += int(row["_seq_n"])
    if not offsets:
        return staged.select(*cols, F.lit(None).cast("bigint").alias(key_col)).filter(F.lit(False))
    offset_df = spark.createDataFrame(offsets, "_seq_pid int, _seq_off long")
    within = F.col("_seq_pos") - F.shiftleft(F.col("_seq_pid").cast("long"), 33)
    return staged.join(F.broadcast(offset_df), "_seq_pid").select(
        *cols, (F.lit(start) + F.col("_seq_off") + within).cast("bigint").alias(key_col)
    )


def running_counts(df: DataFrame, order_cols, flags: dict[str, Column]) -> DataFrame:
    """Add, per flag, the number of rows up to this one for which it holds, in the order of ``order_cols``.

    Rows are dealt to tasks by ranges of the order and written once. Each range counts its own rows and adds what the
    ranges before it hold (one small row per range), so even a single huge group is spread over many tasks.
    """
    order_cols, path = list(order_cols), new_table_path(df.sparkSession, "counted")
    df.withColumns({name: flag.cast("long") for name, flag in flags.items()}).repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    totals = sorted(ranged.groupBy("_range").agg(*[F.sum(name) for name in flags]).collect())
    before, sums = [], [0] * len(flags)
    for number, *counts in totals:
        before.append((number, *sums))
        sums = [total + count for total, count in zip(sums, counts)]
    starts = df.sparkSession.createDataFrame(before, "_range int, " + ", ".join(f"_{name} long" for name in flags))
    so_far = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(starts), "_range").select(
        *df.columns, *[(F.sum(name).over(so_far) + F.col(f"_{name}")).alias(name) for name in flags])
