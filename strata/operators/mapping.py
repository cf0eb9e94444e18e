"""Mapping staged source rows onto warehouse entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import qualify


def editor_names(people: DataFrame) -> DataFrame:
    """Person id to full name, for the actor of a source revision."""
    return people.select(F.col("person_id").alias("_actor_id"), F.col("full_name").alias("source_rev_actor"))


def with_actor(df: DataFrame, people: DataFrame, editor_col: str = "last_edited_by") -> DataFrame:
    """Add ``source_rev_actor``: the editor's full name, NULL when the editor is unknown.

    A left equi-join; people is a small dimension, so adaptive execution broadcasts it once
    its measured size is under the broadcast threshold and sort-merges otherwise.
    """
    names = editor_names(people)
    return df.join(names, df[editor_col] == names["_actor_id"], "left").drop("_actor_id")


def map_customer(customers: DataFrame, people: DataFrame, source: str = "WWI") -> DataFrame:
    """Staged customers as customer versions.

    The name becomes both legal and parent name, the id the customer number, and the risk
    score is ``1 - discount% / 100``. The revision time is the row's ``valid_from`` and the
    actor the last editor's name. Other columns of ``customers`` pass through.
    """
    risk = (F.lit(1) - F.col("standard_discount_percentage") / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,12)")
    mapped = with_actor(customers, people)
    keep = [c for c in customers.columns if c not in {"customer_id", "customer_name", "standard_discount_percentage", "valid_from", "last_edited_by"}]
    return mapped.select(
        qualify("customer_id", source).alias("customer_uid"),
        F.col("customer_name").alias("customer_legal_name"),
        F.col("customer_name").alias("parent_organization_name"),
        F.col("customer_id").cast("string").alias("customer_nbr"),
        risk.alias("risk_score_val"),
        F.lit(source).alias("source_uid"),
        F.col("valid_from").alias("source_rev_dtm"),
        "source_rev_actor",
        *keep,
    )


def map_order(orders: DataFrame, people: DataFrame, source: str = "WWI", legal_entity: str = "NA") -> DataFrame:
    """Staged orders as sales-order versions: qualified order and customer uids, the order date
    and number, the fixed legal entity, no tax or freight, and the edit time and editor."""
    mapped = with_actor(orders, people)
    keep = [c for c in orders.columns if c not in {"customer_id", "order_date", "last_edited_when", "last_edited_by"}]
    return mapped.select(
        qualify("order_id", source).alias("sales_order_uid"),
        F.lit(legal_entity).alias("revenue_legal_entity_uid"),
        qualify("customer_id", source).alias("customer_uid"),
        F.col("order_date").alias("sales_order_date"),
        F.col("order_id").cast("string").alias("sales_order_nbr"),
        F.lit(None).cast("decimal(20,12)").alias("tax_amt"),
        F.lit(None).cast("decimal(20,12)").alias("freight_amt"),
        F.lit(source).alias("source_uid"),
        F.col("last_edited_when").alias("source_rev_dtm"),
        "source_rev_actor",
        *keep,
    )


def map_reference(df: DataFrame, name_col: str, source_col: str, uid_col: str, sep: str = "||") -> DataFrame:
    """Name-keyed masters: the uid is the name qualified by its source system, byte-exact."""
    return df.withColumn(uid_col, qualify(F.col(name_col), F.col(source_col), sep))


def stamp_batch(df: DataFrame, batch_key, loaded_at=None, batch_col: str = "process_batch_key") -> DataFrame:
    """Stamp every row with the run's batch key and, for history, one shared load time."""
    out = df.withColumn(batch_col, F.lit(batch_key).cast("bigint"))
    if loaded_at is not None:
        out = out.withColumn("version_dtm", F.lit(loaded_at).cast("timestamp_ntz"))
    return out
