"""Packing tokenised documents into training sequences by classes of length.

Class k holds the pieces of which k fit in one sequence, that is, those longer than a (k+1)-th and
at most a k-th of it. Every sequence takes exactly k pieces of one class, in the order in which they
come, so no search for room is needed and tasks pack independently of each other. A document that
would leave much of its class's share unused is cut: a piece that fills a share goes first, and the
rest finds a class of its own.

When a task has no more documents, each class has a sequence that is not full. Their pieces are laid
end to end and cut where sequences end; what doesn't fill the last sequence is cut into sequences of
2048, 1024, 512 ... ids. Sequences of such a length need no padding.

Each result row is a piece: ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens`` (ids
of the whole document), ``sequence_id``, ``offset`` within the sequence, and the piece's ``ids`` as
little-endian 32-bit numbers.

Defined results: a document ends with ``END``, so null and empty texts are one piece of one id;
repeated rows are packed as often as they came; an empty table gives no rows. Strings of special
tokens are ordinary text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tokens import gather
from strata.sources.tables import read_table

CAPACITY = 4096
END = 2
#: A piece may leave this part of its share unused; cuts leave no piece shorter than ``SHORTEST``.
UNUSED, SHORTEST = 1 / 64, 16
#: Text that a task tokenises at a time, and words whose ids a worker remembers.
BATCH_BYTES, KNOWN_PARTS = 8_000_000, 500_000
NO_ID = 2**63 - 1
#: Rows of the table of pieces: document, start in it, length, ids of the document, place in the ids at hand.
DOC, START, LENGTH, DOC_TOKENS, AT = range(5)


class TextEncoder:
    """Token ids of texts, encoding each distinct word once.

    The vocabulary never merges across spaces or line ends, nor from a letter or digit to punctuation
    behind it, so the parts between them can be encoded alone.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, list[int]] = {"": []}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``END``, and the number of ids per text."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        counts, ids = self._encode(distinct.dictionary.to_pylist())
        flat, ends = gather(counts, ids, distinct.indices.to_numpy())
        bounds = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return np.insert(flat, bounds[1:], END), np.diff(bounds) + 1

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > KNOWN_PARTS:
            self.known = {"": []}
        parts = [part for word in words for part in split_mark(word)]
        self._learn({part for part in parts if part not in self.known})
        found = [self.known[part] for part in parts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return counts[::2] + counts[1::2], np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())

    def _learn(self, parts: set[str]) -> None:
        """Encodes new parts, those of letters alone many at a time, as their ids show where each ends."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        words = [part for part in parts if part.isalpha()]
        runs, single = [words[first:first + 200] for first in range(0, len(words), 200)], [part for part in parts if not part.isalpha()]
        for run, found in zip(runs, encode([" ".join(run) for run in runs])):
            ends = np.flatnonzero(self.ends_word[found.ids]) + 1
            if len(ends) == len(run):
                ids, ends = found.ids, ends.tolist()
                self.known.update(zip(run, (ids[first:last] for first, last in zip([0, *ends], ends))))
            else:  # some letters count as a letter and a mark
                single += run
        self.known.update(zip(single, (found.ids for found in encode(single))))


def split_mark(word: str) -> tuple[str, str]:
    """A word and the punctuation behind it, in lower case where that is sure to give the same ids."""
    stem = word.rstrip(punctuation)
    if stem and not stem[-1].isalnum():
        stem = word
    return stem.lower() if stem.isascii() else stem, word[len(stem):]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that tasks share the words it knows."""
    return TextEncoder(definition)


def cut(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Number of the document, start and length of every piece, so that it fills its class's share."""
    doc, start, rest, pieces = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), sizes, [np.empty((3, 0), np.int64)]
    while len(doc):
        fitting = capacity // rest
        share = capacity // np.maximum(fitting, 1)
        whole = (fitting > 0) & (rest >= share * (1 - UNUSED))
        length = np.where(whole, rest, np.minimum(capacity // (fitting + 1), rest - SHORTEST))
        pieces.append(np.stack([doc, start, length]))
        more = ~whole
        doc, start, rest = doc[more], (start + length)[more], (rest - length)[more]
    return np.concatenate(pieces, axis=1)


def full_sequences(pieces: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces that fill sequences of their class, with the sequences' numbers, and those left over."""
    fitting = capacity // pieces[LENGTH]
    order = np.argsort(fitting, kind="stable")
    pieces, fitting = pieces[:, order], fitting[order]
    first, counts = (np.unique(fitting, return_index=True, return_counts=True))[1:]
    place = np.arange(len(fitting)) - np.repeat(first, counts)
    full = place < np.repeat(counts, counts) // fitting * fitting
    starts = full & (place % fitting == 0)
    return pieces[:, full], np.cumsum(starts)[full] - 1, pieces[:, ~full]


def last_sequences(pieces: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces laid end to end and cut where sequences end, with the sequences' numbers."""
    begins = np.cumsum(pieces[LENGTH]) - pieces[LENGTH]
    total = int(pieces[LENGTH].sum())
    lengths = [capacity] * (total // capacity) + [1 << bit for bit in range(capacity.bit_length(), -1, -1) if total % capacity >> bit & 1]
    sequences = np.cumsum([0, *lengths])
    places = np.union1d(begins, sequences[:-1])
    of = np.searchsorted(begins, places, "right") - 1
    parts = pieces[:, of]
    parts[START] += places - begins[of]
    parts[AT] += places - begins[of]
    parts[LENGTH] = np.diff(np.append(places, total))
    return parts, np.searchsorted(sequences, places, "right") - 1


class Packer:
    """Packs the documents of one task; sequences are numbered from ``first_id``."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.left, self.left_ids = np.empty((5, 0), np.int64), np.empty(0, np.uint32)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        """The full sequences that these documents complete."""
        doc, start, length = cut(sizes, self.capacity)
        at = (np.cumsum(sizes) - sizes)[doc] + start + len(self.left_ids)
        pieces = np.concatenate([self.left, np.stack([doc_ids[doc], start, length, sizes[doc], at])], axis=1)
        ids = np.concatenate([self.left_ids, ids])
        full, sequence, self.left = full_sequences(pieces, self.capacity)
        rows = self._rows(full, sequence, ids)
        self.left_ids = np.concatenate([ids[:0], *(ids[at:at + length] for at, length in self.left[[AT, LENGTH]].T.tolist())])
        self.left[AT] = np.cumsum(self.left[LENGTH]) - self.left[LENGTH]
        return rows

    def finish(self) -> pa.RecordBatch:
        """The last sequences, made of what was left over in every class."""
        return self._rows(*last_sequences(self.left, self.capacity), self.left_ids)

    def _rows(self, pieces: np.ndarray, sequence: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        begins = np.cumsum(pieces[LENGTH]) - pieces[LENGTH]
        first_id, self.next_id = self.next_id, self.next_id + (int(sequence[-1]) + 1 if len(sequence) else 0)
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(pieces[DOC], mask=pieces[DOC] == NO_ID), "start": pieces[START], "length": pieces[LENGTH],
            "doc_tokens": pieces[DOC_TOKENS], "sequence_id": sequence + first_id,
            "offset": begins - begins[np.searchsorted(sequence, sequence)],
            "ids": pa.array([ids[at:at + length].tobytes() for at, length in zip(pieces[AT].tolist(), pieces[LENGTH].tolist())], pa.binary())})


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``BATCH_BYTES`` of text at a time, but at least one document."""
    ends = np.append(0, np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BATCH_BYTES, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents; ``definition`` is a tokenizer's JSON."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(definition), Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch):
                yield packer.add(part["doc_id"].fill_null(NO_ID).to_numpy(), *encoder(part["text"]))
        yield packer.finish()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All ``documents``, tokenised and packed, with a checksum in place of each piece's ids."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = pack(read_table(spark, tables_dir, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
