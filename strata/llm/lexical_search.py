"""Ranking documents for given items by the words they share, without an index of the documents.

All terms of the items go into one Aho-Corasick automaton, with a space at either end so that only
whole words match. Each text is read through it once, which gives the number of times every item
term occurs. These counts are stored; they yield how many documents hold a term, and with that the
score of every document for every item. A task keeps its best documents per item, and Spark ranks
those of all tasks.

The automaton holds about ``TERMS_AT_ONCE`` terms. More items than that are searched in several
passes over the documents, each with its own share of the items.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
A rare term weighs more than a common one, and a repeated one gains less each time and in longer
documents.

Defined results: null and empty texts hold no terms and are never found; items without terms have no
rows, and rows with the same item id count as one item; repeated documents are ranked as often as
they came; equal scores go by the smaller document id, null last; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored
from strata.llm.tokens import gather
from strata.sources.tables import read_table

BEST = 20
TERMS_AT_ONCE = 200_000
#: Cells of the score table that a task fills at a time, and terms of items that it adds up.
CELLS, POSTINGS = 1_000_000, 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: UTF-8 bytes as they count in terms: lower-cased, or a space between terms.
FOLDED = bytes(code if code > 127 else ord(chr(code).lower()) if chr(code).isalnum() else 32 for code in range(256))
NO_ID = 2**63 - 1


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and how often the item repeats it."""
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return items.select("item_id", F.explode(terms).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def build_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms in folded bytes that are read as one character each."""
    automaton = ahocorasick.Automaton()
    for place, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", place)
    automaton.make_automaton()
    return automaton


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document its number of terms, and which of the given ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, place = shared.value.iter, itemgetter(1)
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                folded = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLDED)
                lengths.append(len(folded.split()))
                found.append(Counter(map(place, find(f" {folded.decode('latin-1')} "))))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_terms": pa.array(lengths, pa.int64()),
                "places": pa.array([list(counts) for counts in found], pa.list_(pa.int32())),
                "counts": pa.array([list(counts.values()) for counts in found], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_terms long, places array<int>, counts array<long>")


class Scorer:
    """Adds up the scores of documents and keeps the best ones of each item."""

    def __init__(self, postings: list[Row], weights: dict[int, int], documents: int, all_terms: int, best: int):
        """``postings`` are sorted by the place of their term."""
        self.item_ids = sorted({row.item_id for row in postings})
        number = {item: i for i, item in enumerate(self.item_ids)}
        places = np.array([row.place for row in postings])
        self.sizes = np.bincount(places, minlength=len(weights))
        self.items = np.array([number[row.item_id] for row in postings])
        self.factors = np.array([row.repeats * weights[row.place] for row in postings], dtype=np.int64)
        self.documents, self.all_terms, self.best = documents, all_terms, best
        self.kept = np.empty((3, 0), dtype=np.int64)
        self.least = np.ones(len(self.item_ids), dtype=np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        """Scores a batch of ``count_terms`` in slices that fit in memory."""
        ends = batch["places"].offsets.to_numpy()
        ends = ends - ends[0]
        places, counts = (batch[name].flatten().to_numpy() for name in ("places", "counts"))
        work = np.concatenate([[0], np.cumsum(self.sizes[places])])[ends]
        ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        norms = 75 + 25 * batch["n_terms"].to_numpy() * self.documents // self.all_terms
        first, rows = 0, max(1, CELLS // len(self.item_ids))
        while first < len(ids):
            last = min(first + rows, max(first + 1, int(np.searchsorted(work, work[first] + POSTINGS, "right")) - 1), len(ids))
            within = slice(ends[first], ends[last])
            self._score(ids[first:last], norms[first:last], np.diff(ends[first:last + 1]), places[within], counts[within])
            first = last

    def _score(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, places: np.ndarray, counts: np.ndarray) -> None:
        gains = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norms, sizes))
        items, _ = gather(self.sizes, self.items, places)
        factors, _ = gather(self.sizes, self.factors, places)
        spread = self.sizes[places]
        cells = np.repeat(np.repeat(np.arange(len(ids)), sizes) * len(self.item_ids), spread) + items
        # Sums of whole numbers far below 2^53 are exact.
        scores = np.bincount(cells, factors * np.repeat(gains, spread), len(ids) * len(self.item_ids)).astype(np.int64)
        doc, item = np.nonzero(scores.reshape(len(ids), -1) >= self.least)
        found = np.stack([item, ids[doc], scores[doc * len(self.item_ids) + item]])
        kept = np.concatenate([self.kept, found], axis=1)
        kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
        rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
        self.kept = kept[:, rank < self.best]
        full = kept[:, rank == self.best - 1]
        self.least[full[0]] = full[2]

    def result(self) -> pa.RecordBatch:
        item, doc, score = self.kept
        return pa.RecordBatch.from_pydict({
            "item_id": pa.array(self.item_ids, pa.int64()).take(pa.array(item)),
            "doc_id": pa.array(doc, mask=doc == NO_ID), "score": pa.array(score)})


def best_documents(docs: DataFrame, postings: list[Row], best: int) -> DataFrame:
    """The best documents that each task finds for items whose terms fit in one automaton."""
    terms = sorted({row.term for row in postings})
    place = {term: i for i, term in enumerate(terms)}
    postings = sorted((Row(item_id=row.item_id, place=place[row.term], repeats=row.repeats) for row in postings), key=itemgetter(1))
    counted = stored(count_terms(docs, terms), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holding = dict(counted.select(F.explode("places").alias("place")).groupBy("place").count().collect())
    weights = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(postings, weights, documents, all_terms, best)
        for batch in batches:
            scorer.add(batch)
        yield scorer.result()

    return counted.where("size(places) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents of every item."""
    terms = stored(item_terms(items.where("item_id IS NOT NULL")), "item-terms")
    passes = max(1, -(-terms.count() // TERMS_AT_ONCE))
    shares = (terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == share).collect() for share in range(passes))
    found = [best_documents(docs, postings, best) for postings in shares if postings]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    # Ranked among a share of the tasks first, so that no task sorts what all of them found for an item.
    part = reduce(DataFrame.union, found).withColumn("part", F.spark_partition_id() % 64)
    near = part.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` that share most with each ``benchmark`` item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
