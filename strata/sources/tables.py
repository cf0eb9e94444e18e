"""Reading the staged input tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``. An existing table that can't be read is an error for
    whoever reads it, not an absent one."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def scan_table(spark: SparkSession, tables_dir: str, name: str, columns=None, where=None) -> DataFrame:
    """Read a table with an optional projection and filter, both pushed to the scan."""
    df = read_table(spark, tables_dir, name)
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in parallel: ``num_partitions`` range queries on
    ``partition_column`` between ``lower`` and ``upper`` (rows outside still arrive, in the end
    ranges). Filters and projections applied afterwards are pushed into the queries."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
