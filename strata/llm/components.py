"""Connected components of a large set of links, by spreading the smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``(member, root)`` for every value in the columns ``a`` and ``b`` of ``links``.

    Each round gives a member the smallest root among its neighbours and then that root's own
    root, which halves the remaining distance; a stored table ends each round's lineage. Rounds
    stop when no root changes. Nothing is gathered but the count of changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("member")).agg(F.least(F.first("a"), F.min("b")).alias("root")), "roots")
    while True:
        near = (
            both.join(roots, both.b == roots.member).groupBy("a").agg(F.min("root").alias("seen"))
            .join(roots, F.col("a") == F.col("member"))
            .select("member", F.col("root").alias("old"), F.least("root", "seen").alias("via"))
        )
        jump = roots.select(F.col("member").alias("via"), F.col("root").alias("beyond"))
        moved = stored(near.join(jump, "via").select("member", "old", F.least("via", "beyond").alias("root")), "roots")
        roots = moved.select("member", "root")
        if moved.where("old <> root").isEmpty():
            return roots
