"""Keyed tables maintained from streams.

A micro-batch's changed rows are appended under its epoch (a retried epoch replaces its own
folder), and readers take the newest row per key across epochs. Together with the stream's
checkpoint this makes every sink idempotent: a restart after a stop neither loses nor doubles
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Store one micro-batch's rows under its epoch, replacing a retried epoch's rows."""
    (
        df.withColumn("_epoch", F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_epoch")
        .parquet(path)
    )


def read_epochs(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows stored by :func:`write_epoch`, with their ``_epoch``."""
    return spark.read.schema(StructType(list(schema.fields) + [StructField("_epoch", LongType())])).parquet(path)


def newest_per_key(rows: DataFrame, keys, order) -> DataFrame:
    """The newest stored row per key by ``order`` (Columns), later epochs winning ties."""
    w = Window.partitionBy(*keys).orderBy(*order, F.col("_epoch").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_epoch")


def _is_directory(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A staged table read as a stream with the schema of its batch read; a micro-batch takes
    new files up to ``batch_bytes`` in all, or one larger file. A table stored as a folder of files is
    streamed as that folder; a single-file table through its parent folder, filtered to it."""
    path = f"{tables_dir}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
