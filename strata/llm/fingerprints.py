"""MinHash fingerprints of documents, their likeness, and the similar documents they lead to.

A fingerprint holds 16 bits of each of the ``PERMUTATIONS`` smallest hash values over a text's word
five-grams, as hexadecimal digits. The bits are taken after mixing the whole value, as the smallest
of many values all begin with zeros. The likeness of two fingerprints is the share of places where
they agree, which estimates the Jaccard similarity of the texts, however long they are.

Defined results: a null text counts as empty, all texts without words share one fingerprint, equal
texts have equal fingerprints, and repeated rows are fingerprinted alike. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import ngram_join
from strata.llm.minhash import MinHasher, Shingler
from strata.llm.stored import stored
from strata.sources.tables import read_table

PERMUTATIONS = 128
BANDS = 32
#: Neighbours by ``doc_id`` are brought together in ranges of about so many documents, or in
#: ``MOST_RANGES`` larger ones. A range is sorted by Spark and read as a stream, so it may be large.
RANGE_ROWS, MOST_RANGES = 5_000, 4_096


class Fingerprinter:
    """Fingerprints batches of texts as rows of 16-bit numbers."""

    def __init__(self) -> None:
        self.shingler, self.hasher = Shingler(), MinHasher(PERMUTATIONS)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        least = self.hasher.signatures(self.shingler(texts))
        least ^= least >> np.uint64(32)
        least *= np.uint64(0x9E3779B97F4A7C15)
        return (least >> np.uint64(48)).astype(">u2")


def as_hex(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of agreeing places, row by row."""
    return (one == other).mean(axis=1)


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a digest of the text) and ``fingerprint`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter()
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "fingerprint": pa.array(as_hex(prints(batch["text"].to_pylist())), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key string, fingerprint string")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Classes of similar documents and their links, as :func:`ngram_join.similar_documents` reports them.

    Texts whose fingerprints agree in a band meet, and all pairs among them are compared on their word
    five-grams, unless their hash values already rule them out. With ``BANDS`` bands, one pair in 20
    million at a similarity of 0.8 shares none.
    """
    digits = PERMUTATIONS * 4 // BANDS
    no_words = as_hex(Fingerprinter()([""]))[0]
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("fingerprint", 1 + i * digits, digits)) for i in range(BANDS)])
    signed = fingerprint(docs).select(F.unhex("text_key").alias("key"), "doc_id", F.when(F.col("fingerprint") != no_words, bands).alias("bands"))
    return ngram_join.similar_documents(docs, stored(signed, "fingerprint-bands"))


def with_successor(docs: DataFrame) -> DataFrame:
    """All documents in ranges of descending ``doc_id``, each range followed by the row after it.

    Columns: ``part`` (the range), ``borrowed`` (true for that extra row), ``doc_id`` and ``text``.
    Rows with the same ``doc_id`` are ordered by their text, null ids come last, and the first row
    follows the last one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = min(MOST_RANGES, max(1, rows.select("doc_id").count() // RANGE_ROWS))
    cuts = rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = F.array(*[F.lit(int(cut)) for cut in sorted(set(cuts))]).cast("array<long>")
    below = F.size(F.filter(bounds, lambda cut: cut >= F.col("doc_id")))
    placed = rows.withColumn("part", F.when(F.col("doc_id").isNull(), F.size(bounds) + 1).otherwise(below))
    lead = F.struct(F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)).alias("order"), F.md5(F.col("text").cast("binary")).alias("key"))
    # The first row of every range, and then its text: one row for each range.
    firsts = stored(placed.groupBy("part").agg(F.min_by(F.struct("doc_id", "text"), lead).alias("first")), "range-starts")
    order = [row.part for row in firsts.select("part").orderBy("part").collect()]
    before = F.create_map(*[F.lit(x) for part, previous in zip(order, order[-1:] + order[:-1]) for x in (part, previous)]) if order else F.create_map(F.lit(0), F.lit(0))
    borrowed = firsts.select(before[F.col("part")].alias("part"), F.lit(True).alias("borrowed"), "first.*")
    return placed.select("part", F.lit(False).alias("borrowed"), "doc_id", "text").union(borrowed)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints sorted rows, their edited texts, and compares each with both and its successor."""
    prints, held = Fingerprinter(), None
    for batch in batches:
        rows = list(zip(*(batch[c].to_pylist() for c in ("borrowed", "doc_id", "text"))))
        own = prints([text for _, _, text in rows])
        if held is not None:
            rows, own = [held[0], *rows], np.vstack([held[1], own])
        held = (rows[-1], own[-1:])
        here = [i for i in range(len(rows) - 1) if not rows[i][0]]
        if not here:
            continue
        edited = [with_tail_replaced(rows[i][2], rows[i + 1][2]) for i in here]
        changed, near, after = prints(edited), own[here], own[[i + 1 for i in here]]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([rows[i][1] for i in here], pa.int64()),
            "n_chars": pa.array([len(rows[i][2]) for i in here], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
            "fingerprint": as_hex(near), "edited_fingerprint": as_hex(changed),
            "near_edited": likeness(near, changed), "near_next": likeness(near, after)})


def with_tail_replaced(text: str, other: str) -> str:
    """The text with its last half (rounded down) replaced by as much of the other's beginning."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit: each document against itself with its second half
    replaced by the start of the next document (descending ``doc_id``), and against that document."""
    return (
        with_successor(docs).repartition("part")
        .sortWithinPartitions("part", "borrowed", F.col("doc_id").desc_nulls_last(), F.md5(F.col("text").cast("binary")))
        .mapInArrow(_edit, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                           " near_edited double, near_next double")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited texts."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
