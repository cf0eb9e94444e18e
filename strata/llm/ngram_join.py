"""Joining documents whose word five-grams overlap: Jaccard similarity of 0.8 or more.

1. Every text gets a MinHash signature, cut into bands; texts equal in a band share a bucket.
   Buckets that hold the same texts are looked at once.
2. Inside a bucket, pairs compare their MinHash values a few at a time. A pair is dropped as soon
   as the probability that it reaches the threshold, given the agreements so far, falls below
   ``TOLERANCE``. What is left is verified on the full shingle sets.
3. A bucket reports how many links each text has and which texts hang together, never the pairs
   themselves, so its output grows with its members. A bucket of more than ``BLOCK`` texts is cut
   into blocks, and each pair of blocks is a piece of work of its own.
4. Links between texts are closed to classes.

Of pairs at a similarity of exactly 0.8, about 1 in 2,800 share no bucket and 1 in 2,400 are dropped
before they are verified, so at least 99.9% are found; the loss falls quickly above that. Links that
are reported are exact.

Identical texts take part once. Defined results: a document without words has no links; a null
text counts as empty; a document without links is a class of its own; repeated rows appear as
often as they came; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.minhash import MinHasher, Shingler
from strata.llm.stored import stored
from strata.sources.tables import read_table

THRESHOLD = 0.8
BANDS, ROWS_PER_BAND = 20, 5
STEP = 20
TOLERANCE = 1e-4
BLOCK = 512


def text_key():
    """Identifies a text: the MD5 of what it holds."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def fewest_agreements(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After each step of ``STEP`` values, the agreements below which a pair is dropped.

    With every similarity equally likely beforehand, k agreements in m values leave a chance of
    P(Binomial(m + 1, threshold) <= k) that the similarity reaches the threshold.
    """
    fewest = []
    for m in range(STEP, BANDS * ROWS_PER_BAND + 1, STEP):
        chance, k = 0.0, -1
        while chance < tolerance:
            k += 1
            chance += comb(m + 1, k) * threshold**k * (1 - threshold) ** (m + 1 - k)
        fewest.append(k)
    return fewest


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the hashes of a text's bands; none for a text without words."""
    shingler, hasher = Shingler(), MinHasher(BANDS * ROWS_PER_BAND)
    for batch in batches:
        shingles = shingler(batch["text"].to_pylist())
        bands = band_hashes(hasher.signatures(shingles))
        yield pa.RecordBatch.from_pydict({
            "key": batch["key"], "doc_id": batch["doc_id"],
            "bands": pa.array([row if len(found) else None for row, found in zip(bands, shingles)], pa.list_(pa.int64())),
        })


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One number per band, different for different bands."""
    mixed = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(signatures), 1), dtype=np.uint64)
    for place in range(ROWS_PER_BAND):
        mixed = (mixed ^ signatures[:, place::ROWS_PER_BAND]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


class Bucket:
    """The texts of one bucket, or of two blocks of a large one, and their verified links."""

    def __init__(self, bands: np.ndarray, signatures: np.ndarray, shingles: list[np.ndarray], slots: np.ndarray):
        self.bands, self.signatures, self.shingles, self.slots = bands, signatures, shingles, slots

    def links(self, band: int, fewest: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Links per text, and for each text the first text that it hangs together with.

        A pair belongs to the first band in which it agrees; other buckets leave it out.
        """
        size = len(self.shingles)
        counts, roots = np.zeros(size, dtype=np.int64), np.arange(size)
        values, codes = np.unique(np.concatenate(self.shingles), return_inverse=True)
        lengths = np.array([len(s) for s in self.shingles])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        mark = np.zeros(len(values), dtype=np.int64)
        for one in range(size - 1):
            others = np.arange(one + 1, size)
            if self.slots[0] != self.slots[-1]:
                others = others[self.slots[others] != self.slots[one]]
            others = others[np.argmax(self.bands[others] == self.bands[one], axis=1) == band]
            others = self._likely(one, others, fewest)
            if not len(others):
                continue
            own = codes[starts[one]:starts[one] + lengths[one]]
            mark[own] = 1
            if len(others) > 8:
                common = np.add.reduceat(mark[codes], starts)[others]
            else:
                common = np.array([mark[codes[starts[o]:starts[o] + lengths[o]]].sum() for o in others])
            mark[own] = 0
            others = others[common >= THRESHOLD * (lengths[one] + lengths[others] - common)]
            if len(others):
                counts[one] += len(others)
                counts[others] += 1
                joined = np.unique(roots[np.append(others, one)])
                roots[np.isin(roots, joined)] = joined[0]
        return counts, roots

    def _likely(self, one: int, others: np.ndarray, fewest: list[int]) -> np.ndarray:
        agreed = np.zeros(len(others), dtype=np.int64)
        for step, least in enumerate(fewest):
            if not len(others):
                break
            part = slice(step * STEP, (step + 1) * STEP)
            agreed += (self.signatures[others, part] == self.signatures[one, part]).sum(axis=1)
            others, agreed = others[agreed >= least], agreed[agreed >= least]
        return others


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads sorted buckets and yields, per linked text, its number of links and its root's key."""
    shingler, hasher, fewest = Shingler(), MinHasher(BANDS * ROWS_PER_BAND), fewest_agreements()
    open_at, rows = None, []

    def close() -> pa.RecordBatch | None:
        if len(rows) < 2:
            return None
        slots = np.array([row[1] for row in rows])
        found = Bucket(np.array([row[2] for row in rows]), np.array([row[4] for row in rows]), [row[3] for row in rows], slots)
        counts, roots = found.links(open_at[0], fewest)
        linked = np.flatnonzero(counts)
        return pa.RecordBatch.from_pydict({
            "a": pa.array([rows[i][0] for i in linked], pa.binary()),
            "b": pa.array([rows[roots[i]][0] for i in linked], pa.binary()),
            "links": pa.array(counts[linked], pa.int64()),
        }) if len(linked) else None

    for batch in batches:
        shingles = [np.unique(s) for s in shingler(batch["text"].to_pylist())]
        signatures = hasher.signatures(shingles)
        places = zip(*(batch[c].to_pylist() for c in ("band", "bucket", "first", "second")))
        slots, keys = batch["slot"].to_pylist(), batch["key"].to_pylist()
        bands = np.array(batch["bands"].to_pylist(), dtype=np.int64)
        for i, place in enumerate(places):
            if place != open_at:
                if (done := close()) is not None:
                    yield done
                open_at, rows = place, []
            rows.append((keys[i], slots[i], bands[i], shingles[i], signatures[i]))
    if (done := close()) is not None:
        yield done


def sign_texts(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and the band hashes of every document, stored."""
    return stored(docs.select(text_key().alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _sign, "key binary, doc_id long, bands array<long>"), "ngram-bands")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Per text in company: its ``places``, the bands in which it shares a bucket and with how many."""
    members = texts.where("bands is not null").select("key", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("one"), F.bit_xor(F.xxhash64(F.lit(7), "key")).alias("two"))
    once = buckets.where("size > 1").groupBy("size", "one", "two").agg(F.min(F.struct("band", "bucket")).alias("at"))
    return (
        members.join(once.select("at.*", "size"), ["band", "bucket"])
        .groupBy("key").agg(F.collect_list(F.struct("band", "bucket", "size")).alias("places"))
    )


def text_links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Per linked text ``a``: a text ``b`` that it hangs together with, and links found there."""
    texts = signed.groupBy("key").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("doc_id"))
    near = stored(texts.join(shared_buckets(texts), "key"), "ngram-near")
    # One row of each text is fetched, found by its doc_id too so that many copies don't meet.
    full = (
        docs.select(text_key().alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("row_id"), "text")
        .join(near.withColumn("row_id", F.coalesce("doc_id", F.lit(-1))), ["key", "row_id"])
        .dropDuplicates(["key", "row_id"])
    )
    blocks = F.ceil(F.col("size") / BLOCK)
    work = (
        full.select("key", "text", "bands", F.explode("places").alias("place"))
        .select("key", "text", "bands", "place.*")
        .withColumn("slot", F.pmod(F.xxhash64(F.lit(3), "key"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("band", "bucket", F.least("slot", "other").alias("first"), F.greatest("slot", "other").alias("second"),
                "slot", "key", "bands", "text")
    )
    place = ["band", "bucket", "first", "second"]
    return work.repartition(*place).sortWithinPartitions(*place, "slot", "key").mapInArrow(_compare, "a binary, b binary, links long")


def classes(docs: DataFrame, signed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per distinct text its ``key``, the first document of its class (``class_id``, ``class_key``) and
    its ``links`` to other texts; and the stored ``key`` of every document. ``signed`` may bring other
    bands than those of :func:`sign_texts`."""
    signed = sign_texts(docs) if signed is None else signed
    links = stored(text_links(docs, signed), "ngram-links")
    roots = components(links)
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    texts = (
        signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        .join(roots.withColumnRenamed("member", "key"), "key", "left").join(counts, "key", "left")
        .select("key", "doc_id", F.coalesce("root", "key").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    heads = texts.groupBy("root").agg(first)
    found = texts.join(heads, "root").select(
        "key", F.col("first.doc_id").alias("class_id"), F.col("first.key").alias("class_key"), "links")
    return found, signed


def similar_documents(docs: DataFrame, signed: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the class's smallest ``doc_id``) and
    ``links``, the number of different texts that reach the threshold with this one."""
    found, signed = classes(docs, signed)
    return signed.select("doc_id", "key").join(found, "key").select("doc_id", "class_id", "links")


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest ``doc_id``."""
    found, _ = classes(docs)
    heads = found.where("key = class_key").select("key", F.coalesce("class_id", F.lit(-1)).alias("id"))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), text_key().alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"))
        .join(heads, ["key", "id"], "left_semi").dropDuplicates(["key", "id"]).select("doc.*")
    )


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar documents among all of ``documents``."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
