"""Following links between rows of one table: chains to their end, and groups of rows that share a trait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_table_path
from strata.sources.sinks import full_refresh


def chain_ends(links: DataFrame, member: str, target: str) -> DataFrame:
    """``member`` and ``end``: where following the links from each member leads, however many there are.

    ``links`` has one row per member. A chain ends at a member that links to itself or to nothing; if it runs in a
    circle, its end is the smallest member of the circle. Targets that aren't listed link to themselves and are returned too.

    Each round doubles the number of links that a row has followed, so a chain of a million links takes about twenty.
    ``least`` is the smallest member met on the way; seen from a place far enough along, it is the chain's end.
    """
    spark = links.sparkSession
    listed = links.select(F.col(member).alias("member"), F.coalesce(target, member).alias("next"))
    others = listed.select(F.col("next").alias("member")).distinct().join(listed, "member", "left_anti")
    walked = listed.union(others.select("member", "member")).select("member", "next", F.col("member").alias("least"), F.expr("nullif(member, member)").alias("end"))
    walked = full_refresh(walked, new_table_path(spark, "chains"))
    while True:
        ahead = walked.select(F.col("member").alias("next"), F.col("next").alias("beyond"), F.col("least").alias("seen"))
        moved = (F.col("seen") < F.col("least")) | ~F.col("seen").eqNullSafe(F.col("end"))
        step = full_refresh(walked.join(ahead, "next").select(
            "member", F.col("beyond").alias("next"), F.least("least", "seen").alias("least"), F.col("seen").alias("end"), moved.alias("moved")),
            new_table_path(spark, "chains"))
        walked = step.drop("moved")
        if step.where("moved").isEmpty():
            return walked.select("member", "end")


def trait_groups(traits: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest member of its group, for rows of ``member`` and ``trait``.

    Members that share a trait are in one group, and so are those linked through others. Members meet at their
    traits and never in pairs, so a trait that very many share costs no more than its rows. Only members that
    share a trait with another one are returned.
    """
    spark = traits.sparkSession
    shared = traits.groupBy("trait").agg(F.min("member").alias("first"), F.max("member").alias("last")).where("first < last")
    held = full_refresh(traits.distinct().join(shared.select("trait"), "trait"), new_table_path(spark, "traits"))
    roots = held.select("member", F.col("member").alias("root")).distinct()
    while True:
        smallest = held.join(roots, "member").groupBy("trait").agg(F.min("root").alias("root"))
        near = held.join(smallest, "trait").groupBy("member").agg(F.min("root").alias("near")).join(roots, "member")
        # The root's own root is nearer to the end, which halves the way that is left.
        beyond = roots.select(F.col("member").alias("near"), F.col("root").alias("beyond"))
        step = full_refresh(near.join(beyond, "near").select("member", F.least("near", "beyond").alias("root"), F.col("root").alias("old")),
                            new_table_path(spark, "groups"))
        roots = step.select("member", "root")
        if step.where("root <> old").isEmpty():
            return roots
