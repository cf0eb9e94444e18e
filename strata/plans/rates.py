"""Exchange-rate seeding: effective-dated ranges per currency pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.versioning import close_ranges
from strata.session import new_table_path
from strata.sources.sinks import full_refresh, insert_missing
from strata.sources.tables import read_table

PAIR = ["base_currency_code", "target_currency_code"]
RATE_COLUMNS = ["base_currency_code", "target_currency_code", "begin_date", "end_date", "exchange_rate"]


def close_rates(rates: DataFrame) -> DataFrame:
    """Distinct rate rows, each ending the day before the next greater begin of its pair; the
    stated ends are ignored and the pair's last begin stays open."""
    return close_ranges(rates.select(*RATE_COLUMNS).distinct(), PAIR, "begin_date", "end_date").select(*RATE_COLUMNS)


def close_exchange_rate_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate seed effective-dated per currency pair."""
    return close_rates(read_table(spark, tables_dir, "exchange_rates"))


def seed_rates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming rates whose (pair, begin) the stored table lacks, keep stored rates as
    they are, then re-close every pair so a stored open range ends where a newer rate begins."""
    merged = insert_missing(stored.select(*RATE_COLUMNS), incoming.select(*RATE_COLUMNS).distinct(), PAIR + ["begin_date"])
    return close_rates(merged)


def write_rates(rates: DataFrame, spark: SparkSession) -> DataFrame:
    """Store the rate table, replacing the previous copy."""
    return full_refresh(rates, new_table_path(spark, "exchange_rates"))
