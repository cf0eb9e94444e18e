"""Tables that cut a job in two: written once to the shared folder, then read as often as needed.

Reading a stored table back gives the same rows however often an executor is lost, which matters
where rows carry numbers that a second run of the same code would give out differently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import new_table_path

#: A table of at most so many narrow rows may be sent to every task.
BROADCAST_ROWS = 100_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it as read back."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """As :func:`stored`, in buckets of ``key``, so that a join on it doesn't shuffle these rows again.

    The catalogue lists the table only until it is read back; the files stay.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", new_table_path(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def small_side(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows as a join side: broadcast if few rows, else left to Spark."""
    return df.hint("broadcast") if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
