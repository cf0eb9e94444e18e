"""Seeding reference tables: add only what the stored table lacks; merge revised rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_table_path
from strata.sources.sinks import append_batch, insert_missing, upsert, full_refresh

FISCAL_PERIOD_KEY = ["fiscal_year", "fiscal_period_of_year"]
RULE_REVISION_COLUMNS = ["threshold_value", "target_value", "query", "version"]


def insert_missing_holidays(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored holidays unchanged plus one row per incoming date the store lacks, carrying that
    date's smallest description in binary order (descriptions kept byte-exact)."""
    per_date = incoming.groupBy("holiday_date").agg(F.min("holiday_desc").alias("holiday_desc"))
    return insert_missing(stored.select("holiday_date", "holiday_desc"), per_date, ["holiday_date"])


def seed_fiscal_periods(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored periods unchanged plus incoming periods whose (year, period) the store lacks."""
    return insert_missing(stored, incoming.select(*stored.columns).distinct(), FISCAL_PERIOD_KEY)


def upsert_rules(stored: DataFrame, revised: DataFrame) -> DataFrame:
    """Insert new rule keys whole; for existing keys take the revised threshold, target, query
    and version only when the revision's version differs (NULL-safe). Other columns keep the
    stored values; unmatched stored rules are kept."""
    return upsert(
        stored, revised, ["rule_key"], RULE_REVISION_COLUMNS,
        when=lambda t, s: ~t("version").eqNullSafe(s("version")),
    )


def write_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Store a seeded table, replacing the previous copy."""
    return full_refresh(df, new_table_path(spark, name))


def append_log_batch(df: DataFrame, path: str) -> DataFrame:
    """Append one extract batch to a log partitioned by batch; a retry replaces the batch."""
    return append_batch(df, path, "process_batch_key")
