"""Byte-level BPE vocabularies: splitting texts to words, and words to token ids.

Spark splits the texts, so that Python receives whole columns of words and encodes each distinct
word of a batch once. Texts with characters that the JVM's Unicode tables don't know yet are split
in Python by the same pattern.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts split to words before byte pairs are merged; goes with the vocabularies of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_JVM_PATTERN = SPLIT_PATTERN.replace(r"\s", r"\p{IsWhite_Space}").replace(r"\S", r"\P{IsWhite_Space}")


def default_ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """The vocabulary as token bytes and their ids: one small file, read on the driver."""
    with open(path or default_ranks_path(), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` (in order, spaces included) and ``unsplit``, a text left to Python."""
    text = F.coalesce("text", F.lit(""))
    unknown = text.rlike(r"\p{Cn}")
    words: Column = F.when(~unknown, F.regexp_extract_all(text, F.lit(_JVM_PATTERN), F.lit(0)))
    return docs.select(F.col("doc_id").cast("long"), words.alias("words"), F.when(unknown, text).alias("unsplit"))


def word_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Number of words per row of ``split_words``, and all words in order as codes of distinct ones."""
    words, unsplit = batch["words"], batch["unsplit"]
    if unsplit.null_count < len(unsplit):
        split = regex.compile(SPLIT_PATTERN).findall
        words = pa.array([split(text) if text is not None else row for row, text in zip(words.to_pylist(), unsplit.to_pylist())],
                         pa.list_(pa.string()))
    return np.diff(words.offsets.to_numpy()), words.flatten().dictionary_encode()


class WordEncoder:
    """Encodes words, remembering those it has seen up to a limit."""

    LIMIT = 500_000

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, list[int]] = {}

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids per word, and the ids of all words in one row."""
        known, encode, out = self.known, self.encoding.encode_ordinary, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= self.LIMIT:
                    known.clear()
                ids = known[word] = encode(word)
            out.append(ids)
        counts = np.fromiter(map(len, out), dtype=np.int32, count=len(out))
        flat = np.fromiter((i for ids in out for i in ids), dtype=np.int32, count=int(counts.sum()))
        return counts, flat


def gather(counts: np.ndarray, flat: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lays out the ids of words ``codes`` one after another; also gives where each word starts."""
    starts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    sizes = counts[codes]
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    places = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], sizes)
    return flat[places], ends


def tokenize(batch: pa.RecordBatch, encode: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a batch of ``split_words``, and where each document starts and ends."""
    lengths, words = word_lists(batch)
    ids, ends = gather(*encode(words.dictionary.to_numpy(zero_copy_only=False).tolist()), words.indices.to_numpy())
    return ids, ends[np.concatenate([[0], np.cumsum(lengths)])]
