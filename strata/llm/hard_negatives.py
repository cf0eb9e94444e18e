"""Mining hard negatives: rows of another label that come close to an anchor, but not too close.

An anchor's positives are its nearest rows of the same label. A negative scores at least
``LEAST_PERCENT`` and at most ``MOST_PERCENT`` of what the positive does; the highest-scoring ones
are returned. Scores are inner products of whole numbers.

Rows and anchors are dealt to tiles of limited size, and each tile finds its own best rows. It keeps
the mean and the deviation of every segment of a vector. For two segments the product of their means,
plus or minus the product of their deviations, bounds the inner product. Rows whose bounds rule them
out go after a few wide segments, more of them after narrower ones, and only the rest are scored.

Defined results: rows without an id, a label or a vector, or with a component that is null or not
finite, take no part; a shorter vector counts as filled up with zeros; equal scores go by the smaller
id; an anchor without positives or negatives has no rows, and neither has an empty table. Scores are
exact up to 2^52.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Segments per vector, from the first bounds to the last.
LEVELS = (8, 32)
#: Most components on either side of a tile, and the fewest rows worth a tile of their own.
TILE_COMPONENTS, TILE_ROWS = 4_000_000, 256
#: Scores are whole numbers, so bounds this much wider outlast rounding.
SLACK = 0.5


class Vectors:
    """A matrix of vectors with the summaries of their segments."""

    def __init__(self, column: pa.ChunkedArray, width: int):
        lists = column.combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        self.values = np.zeros((len(lists), width))
        self.values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
        self.summaries = []
        for count in LEVELS:
            starts = np.unique(np.arange(count) * width // count)
            sizes = np.diff(np.append(starts, width))
            means = np.add.reduceat(self.values, starts, axis=1) / sizes
            rest = (self.values - np.repeat(means, sizes, axis=1)) ** 2
            self.summaries.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(rest, starts, axis=1))))


def possible_rows(rows: Vectors, anchors: Vectors, anchor: int, pool: np.ndarray, ranges: Sequence[tuple[float, float]], k: int) -> np.ndarray:
    """Those of ``pool`` that may be among the ``k`` highest scores within one of the ranges."""
    for (means, deviations), (anchor_means, anchor_deviations) in zip(rows.summaries, anchors.summaries):
        middle, spread = means[pool] @ anchor_means[anchor], deviations[pool] @ anchor_deviations[anchor] + SLACK
        lower, upper = middle - spread, middle + spread
        keep = np.zeros(len(pool), dtype=bool)
        for low, high in ranges:
            surely = lower[(lower >= low) & (upper <= high)]
            least = max(low, np.partition(surely, -k)[-k]) if len(surely) >= k else low
            keep |= (upper >= least) & (lower <= high)
        pool = pool[keep]
    return pool


def nearest_in_tile(rows: pa.Table, anchors: pa.Table, same_label: bool, k: int) -> pa.Table:
    """Per anchor and range, the tile's ``k`` highest-scoring rows with the anchor's label, or with another one."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    width = max(1, *(len(vector) for side in (rows, anchors) for vector in side["vector"]))
    row_vectors, anchor_vectors = Vectors(rows["vector"], width), Vectors(anchors["vector"], width)
    pools = {label: np.flatnonzero((labels == label) == same_label) for label in np.unique(anchors["label"].to_numpy())}
    found: list[tuple] = []
    for i, (anchor, label, ranges) in enumerate(zip(*(anchors[name].to_pylist() for name in ("vec_id", "label", "ranges")))):
        pool = pools[label][ids[pools[label]] != anchor]
        bounds = [(each["low"], each["high"]) for each in ranges]
        pool = possible_rows(row_vectors, anchor_vectors, i, pool, bounds, k)
        scores = row_vectors.values[pool] @ anchor_vectors.values[i]
        order = np.lexsort((ids[pool], -scores))
        pool, scores = pool[order], scores[order]
        for each, (low, high) in zip(ranges, bounds):
            best = np.flatnonzero((scores >= low) & (scores <= high))[:k]
            found.append((anchor, each["positive_id"], each["positive_score"], ids[pool[best]], scores[best]))
    sizes = [len(best) for *_, best in found]
    near = {name: np.concatenate([np.empty(0), *(row[i] for row in found)]).astype(np.int64) for i, name in ((3, "near_id"), (4, "near_score"))}
    places = pa.array(np.repeat(np.arange(len(found)), sizes))
    known = [pa.array([row[i] for row in found], pa.int64()).take(places) for i in range(3)]
    return pa.table([*known, *near.values()], ["anchor_id", "positive_id", "positive_score", *near])


def nearest(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, tiles: tuple[int, int]) -> DataFrame:
    """The ``k`` highest-scoring rows of every anchor and range, over all tiles, with their ``rank``."""
    row_parts, anchor_parts = tiles
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.select("*", deal(row_parts).alias("row_part"), every(anchor_parts).alias("anchor_part"))
    right = anchors.toDF(*anchors.columns).select("*", every(row_parts).alias("row_part"), deal(anchor_parts).alias("anchor_part"))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        return nearest_in_tile(ours, theirs, same_label, k)

    found = left.groupBy("row_part", "anchor_part").cogroup(right.groupBy("row_part", "anchor_part")).applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, near_id long, near_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("near_score"), "near_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def tile_counts(rows: DataFrame, anchors: DataFrame) -> tuple[int, int]:
    """Into how many parts to deal rows and anchors: enough to keep the cluster busy and each tile small."""
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    largest = max(1, TILE_COMPONENTS // max(1, width or 0))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-count // largest), min(tasks, count // TILE_ROWS)), max(1, -(-anchors.count() // largest))


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that take part."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)


def mine(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Hard negatives of every anchor and positive; ``rows`` has ``vec_id``, ``label`` and ``vector`` of whole numbers."""
    rows = usable(rows)
    anchors = rows.where(is_anchor)
    tiles = tile_counts(rows, anchors)
    anywhere = F.array(F.struct(
        F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = nearest(rows, anchors.withColumn("ranges", anywhere), True, positives, tiles)
    percent = lambda share, score: F.lit(share) * score / 100
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("near_id").alias("positive_id"), F.col("near_score").alias("positive_score"),
        percent(LEAST_PERCENT, F.col("near_score")).alias("low"), percent(MOST_PERCENT, F.col("near_score")).alias("high"))).alias("ranges"))
    return nearest(rows, anchors.join(ranges, "vec_id"), False, negatives, tiles).select(
        "anchor_id", "positive_id", "rank", F.col("near_id").alias("negative_id"), "positive_score", F.col("near_score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for every hundredth vector.

    Components are compared in steps of 1/256. Every seventh vector moves on to the next of ten
    labels first, so that clusters aren't pure.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    whole = F.when(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), finite)
    return mine(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
