"""Exact de-duplication by merging runs of text digests in a tree.

Texts are equal when they are identical after removing ASCII white space. Every document becomes a
small digest entry in one of ``RUNS`` runs. Each round merges ``FAN_IN`` neighbouring runs into
one, keeping per digest the best row seen so far and the number of rows it stands for; after the
last round one run holds every digest once. A text copied a million times therefore meets as a
million rows nowhere: map-side aggregation and the runs reduce it level by level. Runs are merged by
grouped aggregation, not by sorting them and exchanging them pairwise: the result is the same, every
executor takes part in each round, and two rounds are enough.

Defined results: a null text counts as empty, and empty texts equal each other. Among equal texts
the row with the longest original text stays, then the smallest ``doc_id`` (null last). Of fully
repeated rows (same text, same ``doc_id``) exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: Runs at the leaves of the merge tree, and how many merge into one per round.
RUNS, FAN_IN = 64, 8


def squeezed(text: Column) -> Column:
    """The text without its ASCII white space; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def digest_entries(docs: DataFrame) -> DataFrame:
    """One entry per distinct (text, length, doc_id): the digest, a second hash that verifies it,
    and how many rows it stands for."""
    text = squeezed(F.col("text"))
    return (
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("length"),
            F.sha2(text, 256).alias("text_sha256"),
            F.xxhash64(text).alias("verifier"),
        )
        .groupBy("text_sha256", "verifier", "doc_id", "length")
        .agg(F.count("*").alias("rows"))
    )


def merge_runs(entries: DataFrame) -> DataFrame:
    """The surviving row of every digest: ``keep_id``, ``keep_length``, ``group_size``."""
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    runs = entries.select(
        "text_sha256", "verifier", rank.alias("best"), F.col("rows").alias("group_size"),
        F.pmod(F.xxhash64("doc_id", "length"), F.lit(RUNS)).alias("run"),
    )
    width = RUNS
    while width > 1:
        width = -(-width // FAN_IN)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", "text_sha256", "verifier")
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    return runs.select("text_sha256", "verifier", F.col("best.doc_id").alias("keep_id"),
                       (-F.col("best.shorter")).alias("keep_length"), "group_size")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    entries = digest_entries(docs)
    is_best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    return (
        entries.join(merge_runs(entries), ["text_sha256", "verifier"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
        .select("doc_id", "keep_id", "group_size", (is_best & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; one row for each distinct text."""
    keys = ["sha", "id", "unnamed", "length"]
    best = merge_runs(digest_entries(docs)).select(
        F.col("text_sha256").alias("sha"), F.coalesce("keep_id", F.lit(0)).alias("id"),
        F.col("keep_id").isNull().alias("unnamed"), F.col("keep_length").alias("length"))
    return (
        docs.select(
            F.struct(*docs.columns).alias("doc"),
            F.sha2(squeezed(F.col("text")), 256).alias("sha"), F.coalesce("doc_id", F.lit(0)).alias("id"),
            F.col("doc_id").isNull().alias("unnamed"), F.length(F.coalesce("text", F.lit(""))).alias("length"))
        .join(best, keys, "left_semi")
        .dropDuplicates(keys)  # clustered on the keys by the join already
        .select("doc.*")
    )


def mark_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all of ``documents``."""
    return mark_duplicates(read_table(spark, tables_dir, "documents"))
