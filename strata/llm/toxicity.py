"""A toxicity classifier on bags of subwords, trained in numpy.

A word is the bag of its character n-grams, its edges included, so a misspelt or inflected insult
shares most of its n-grams with known ones. Each n-gram has an embedding; the embeddings of
``WINDOW`` neighbouring words are averaged and a linear layer turns the average into the
probability of being toxic. Embeddings and layer are trained jointly. A document is as toxic as its
worst place: a few insults count as much in a long text as in a short one.

The model is fitted on at most ``SAMPLE`` labelled documents of each kind, of up to
``LONGEST_SAMPLE`` characters each, drawn by a hash. Scoring covers whole texts of any length.

Defined results: null and empty texts get the model's score for nothing said, which is low;
repeated rows are scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

SAMPLE = 1_500
LONGEST_SAMPLE = 100_000
WINDOW = 3
SIZES = (3, 4, 5)
BUCKETS, DIMENSIONS = 1 << 18, 8
THRESHOLD = 0.3

_CHUNK_BYTES = 1 << 19
_SPACE = 32
#: ASCII letters and digits stay, other ASCII characters separate words; bytes of other letters stay.
_FOLD = np.array([b if b >= 128 or chr(b).isalnum() else _SPACE for b in range(256)], dtype=np.uint8)


@dataclass
class Subwords:
    """The n-grams of a chunk of texts: their buckets, by word, and the words by text."""

    grams: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def subwords(texts: list[str]) -> Subwords:
    """Hashes all n-grams within words; an n-gram may start or end with the space around the word."""
    encoded = [text.lower().encode("utf-8", "surrogatepass") for text in texts]
    data = _FOLD[np.frombuffer(b" ".join([b"", *encoded, b"     "]), dtype=np.uint8)]
    space = data == _SPACE
    here = np.arange(len(data))
    next_space = np.minimum.accumulate(np.where(space, here, len(data))[::-1])[::-1]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in encoded]))
    size = len(data) - max(SIZES)
    table = np.full((size, len(SIZES)), -1, dtype=np.int32)
    rolling = data[:size].astype(np.uint32)
    for length in range(2, max(SIZES) + 1):
        rolling = rolling * np.uint32(0x01000193) + data[length - 1:length - 1 + size]
        if length in SIZES:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1)
            within = next_space[1:size + 1] >= here[:size] + length - 1
            table[within, SIZES.index(length)] = (mixed >> np.uint32(14))[within].astype(np.int32)
    per_place = (table >= 0).sum(axis=1)
    ends = np.concatenate([[0], np.cumsum(per_place)])
    first = ends[starts]
    return Subwords(table[table >= 0], first, np.diff(np.append(first, ends[-1])), bounds)


@dataclass
class Model:
    """What the trained embeddings and the linear layer come to: a weight per n-gram, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of being toxic for every text."""
        out, chunk, size = [], [], 0
        for text in texts:
            chunk.append(text)
            size += len(text)
            if size >= _CHUNK_BYTES:
                out.append(self._chunk(chunk))
                chunk, size = [], 0
        if chunk:
            out.append(self._chunk(chunk))
        return 1 / (1 + np.exp(-np.concatenate(out))) if out else np.empty(0)

    def _chunk(self, texts: list[str]) -> np.ndarray:
        found = subwords(texts)
        logits = np.full(len(texts), self.bias)
        if len(found.starts):
            sums = _sums(self.weights[found.grams], found.starts, found.counts)
            places = windows(sums, found.counts, found.bounds) + self.bias
            filled = np.flatnonzero(np.diff(found.bounds))
            logits[filled] = np.maximum.reduceat(places, found.bounds[filled])
        return logits


def _sums(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum per word; words without n-grams have none."""
    ends = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return ends[starts + counts] - ends[starts]


def windows(sums: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The average over the n-grams of each word and those after it, within its text."""
    first, last = window_ends(bounds)
    total, number = (np.concatenate([[0], np.cumsum(x)]) for x in (sums, counts))
    return (total[last] - total[first]) / np.maximum(number[last] - number[first], 1)


def window_ends(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.arange(bounds[-1])
    return first, np.minimum(first + WINDOW, np.repeat(bounds[1:], np.diff(bounds)))


def distinct_words(found: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams, starts and counts of each different word, and which of them every word is."""
    mixed = (found.grams.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    ends = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(29)), dtype=np.uint64)])
    _, chosen, which = np.unique(ends[found.starts + found.counts] - ends[found.starts], return_index=True, return_inverse=True)
    counts = found.counts[chosen]
    starts = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(found.starts[chosen] - starts, counts)
    return found.grams[places], starts, counts, which


def train(texts: list[str], toxic: np.ndarray, weight: np.ndarray, rounds: int = 120, warm_up: int = 40, seed: int = 5) -> Model:
    """Fits the model by gradient descent over all texts at once.

    In the first rounds every place of a toxic text counts as toxic, which teaches the words that
    only toxic texts have. From then on a text is judged by its worst place alone.
    """
    found = subwords(texts)
    grams, starts, counts, which = distinct_words(found)
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = draw.normal(0, 1, DIMENSIONS), np.array([-2.0])
    rows = np.flatnonzero(np.diff(found.bounds))
    toxic, weight = toxic[rows].astype(float), weight[rows] / weight[rows].sum()
    words = np.diff(found.bounds)[rows]
    first, last = window_ends(found.bounds)
    number = np.concatenate([[0], np.cumsum(found.counts)])
    held = np.maximum(number[last] - number[first], 1)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (embeddings, layer, bias)]
    for step in range(1, rounds + 1):
        sums = _sums((embeddings @ layer)[grams], starts, counts)[which]
        places = windows(sums, found.counts, found.bounds) + bias
        if step <= warm_up:
            wrong = (1 / (1 + np.exp(-places)) - np.repeat(toxic, words)) * np.repeat(weight / words, words)
        else:
            worst = np.maximum.reduceat(places, found.bounds[rows])
            is_worst = places == np.repeat(worst, words)
            wrong = is_worst * np.repeat((1 / (1 + np.exp(-worst)) - toxic) * weight, words)
        share = np.concatenate([[0.0], np.cumsum(np.bincount(first, wrong / held, len(first) + 1) - np.bincount(last, wrong / held, len(first) + 1))])
        pull = np.bincount(grams, np.repeat(np.bincount(which, share[1:-1], len(counts)), counts), BUCKETS)
        slopes = (pull[:, None] * layer + 1e-7 * embeddings, pull @ embeddings, np.array([wrong.sum()]))
        for value, slope, (mean, square) in zip((embeddings, layer, bias), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model((embeddings @ layer).astype(np.float32), float(bias[0]))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Trains on a bounded sample of the labelled documents outside the held-out quarter."""
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (0, 1)]
    texts = docs.where(F.length("text") <= LONGEST_SAMPLE).select("doc_id", "text")
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").orderBy("doc_id", "text").limit(4 * SAMPLE).collect()
    if len({row.toxic for row in rows}) < 2:
        return Model(np.zeros(BUCKETS, dtype=np.float32), -2.0)
    toxic = np.array([row.toxic for row in rows])
    weight = np.array([sizes[kind] / max(1, (toxic == kind).sum()) for kind in toxic])
    return train([row.text for row in rows], toxic, weight)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every document; the model is of a fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": model.scores(batch["text"].to_pylist())})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, score double")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` scored by a model of those labelled, with the held-out quarter marked."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
