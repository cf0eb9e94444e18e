"""Cross-referencing the customers of several source systems, so that records of one customer share a master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.linking import trait_groups
from strata.session import new_table_path
from strata.sources.sinks import full_refresh


def match_customers(customers: DataFrame) -> DataFrame:
    """Each ``customer_uid`` with its ``source_uid`` and ``master_customer_uid``, the smallest uid of its group.

    Customers match if they agree in the digits of ``phone_number``, or in ``delivery_postal_code`` and
    ``customer_name`` (apart from case and extra spaces). A uid may have several rows; any of them may match.
    Missing phone numbers, postal codes and names match nothing.
    """
    phone = F.nullif(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit(""))
    name = F.nullif(F.trim(F.regexp_replace(F.lower("customer_name"), " +", " ")), F.lit(""))
    place = F.col("delivery_postal_code").cast("string")
    traits = customers.select(F.col("customer_uid").alias("member"), F.explode(F.array(
        F.when(phone.isNotNull(), F.array(phone)), F.when(name.isNotNull() & place.isNotNull(), F.array(place, name)))).alias("trait"))
    groups = trait_groups(traits.where("trait is not null"))
    uids = customers.select("customer_uid", "source_uid").distinct()
    return uids.join(groups, uids.customer_uid == groups.member, "left").select(
        "customer_uid", F.coalesce("root", "customer_uid").alias("master_customer_uid"), "source_uid")


def build_xref(customers: DataFrame, path: str | None = None) -> DataFrame:
    """Write the cross-reference table of ``customers`` and return it as stored."""
    return full_refresh(match_customers(customers), path or new_table_path(customers.sparkSession, "customer_xref"))
