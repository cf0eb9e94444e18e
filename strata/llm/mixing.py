"""Mixing sources to target weights by repeating and sampling whole documents.

A source's share of the mix follows its weight, but no source is repeated more than
``MAX_REPEATS`` times: what a source can't supply is shared out again by weight among the others.
A document is taken ``floor(rate)`` times, and once more with a probability equal to the rest of
the rate. That draw hashes the document with a seed, so reruns agree; among ``SEEDS`` seeds each
source uses the one whose draws bring its taken words closest to the target.

Defined results: a null text has size 0, documents with a null source form a source of their own,
sources without words get the target 0, and repeated rows are drawn alike. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import small_side, stored
from strata.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed) -> Column:
    """A number in [0, 1) fixed by the document and the seed."""
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mix"), seed), F.lit(1 << 40)) / float(1 << 40)


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source: ``source_size``, ``target`` and ``rate``. The table has a row per source.

    Sources fill up in the order of how soon they reach their limit. With the first k of them at
    their limits, the others share the rest by weight; the first k at which nobody else exceeds
    its limit is the answer that resharing step by step would reach.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.pmod(position, F.lit(len(WEIGHTS))) + 1).cast("int"))
    limit = F.col("source_size") * MAX_REPEATS
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (
        (F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    )
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("shared", F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("shared") * F.col("weight"), limit.cast("double"))))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_REPEATS)))).otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's ``source_size``, ``target`` and ``copies`` (how often the mix takes it)."""
    taken = F.floor("rate") + F.when(draw(F.col("seed")) < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return (
        rows.alias("r").join(small_side(plan).alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .select("r.*", "source_size", "target", "rate", "seed")
        .withColumn("copies", taken.cast("long"))
        .drop("rate", "seed")
    )


def plan_sources(sized: DataFrame) -> DataFrame:
    """Per source its size, target, rate and the seed that meets the target best."""
    targets = stored(source_targets(sized), "mix-targets")
    extra = F.col("rate") - F.floor("rate")
    drawn = sized.alias("s").join(small_side(targets).alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    sums = drawn.select("t.*", "doc_id", "size").groupBy(*targets.columns).agg(
        F.array(*[F.sum(F.when(draw(F.lit(k)) < extra, F.col("size")).otherwise(0)) for k in range(SEEDS)]).alias("sums"))
    miss = F.transform("sums", lambda got, k: F.struct(
        F.abs(F.floor("rate") * F.col("source_size") + got - F.col("target")).alias("miss"), k.alias("seed")))
    return stored(sums.select(*targets.columns, F.array_min(miss)["seed"].alias("seed")), "mix-sources")


def size_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` of every document, counted once and stored."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document repeated as often as the mix takes it, columns unchanged."""
    named = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source")
    return (
        with_copies(named, plan_sources(size_documents(docs)))
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc.*")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` mixed: their sizes, the targets of their sources and the words taken."""
    sized = size_documents(read_table(spark, tables_dir, "documents"))
    return with_copies(sized, plan_sources(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
