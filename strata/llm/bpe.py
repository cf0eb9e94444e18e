"""Byte-level BPE encoding that encodes each distinct word of the whole corpus once, and decoding.

1. Documents are read in blocks. A block is stored as its distinct words, dealt to shards by their
   hash, and the positions at which they stand.
2. The words of all blocks meet by shard. A word belongs to one shard, is encoded there once, and
   its ids go back to the blocks that asked.
3. Each block lays the ids out by position and yields its documents again.

Only distinct words per block travel, so a word that fills the corpus costs a row entry per block.
Positions stay where they are stored, in buckets by block, and the ids come to them.
Decoding looks every id up in the vocabulary's table of token bytes.

Defined results: a null text counts as empty, an empty text has no ids, repeated rows stay, and an
empty table gives an empty result. No special tokens are added or recognised.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import stored_by
from strata.llm.tokens import WordEncoder, gather, load_ranks, split_words, word_lists
from strata.sources.tables import read_table

SHARDS = 256
#: Most documents in a block.
BLOCK_DOCS = 5_000
#: Documents leave a block, and are decoded, in batches of about so many ids.
BATCH_IDS = 500_000
_CODEC = pa.Codec("zstd", compression_level=6)
_ASKED = pa.struct([("shard", pa.int32()), ("lengths", pa.binary()), ("size", pa.int32()), ("text", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers; first bytes, second bytes and so on lie together, as they are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return np.int64(values.nbytes).tobytes() + _CODEC.compress(planes.tobytes(), asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = int(np.frombuffer(data[:8], np.int64)[0])
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _pack_words(words: list[str]) -> dict:
    """Words as their lengths and one compressed text."""
    text = "".join(words).encode("utf-8", "surrogatepass")
    return {"lengths": _pack(np.fromiter(map(len, words), np.int32, len(words))), "size": len(text),
            "text": _CODEC.compress(text, asbytes=True)}


def _unpack_words(packed: dict) -> list[str]:
    text = pa.decompress(packed["text"], decompressed_size=packed["size"], codec="zstd", asbytes=True).decode("utf-8", "surrogatepass")
    ends = np.cumsum(_unpack(packed["lengths"], "i4")).tolist()
    return [text[first:last] for first, last in zip([0, *ends], ends)]


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: who is in it, its word positions, its words by shard."""
    for batch in (batch.slice(first, BLOCK_DOCS) for batch in batches for first in range(0, batch.num_rows, BLOCK_DOCS)):
        lengths, words = word_lists(batch)
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        shard = (pd.util.hash_array(distinct, categorize=False) % SHARDS).astype(np.uint16) \
            if len(distinct) else np.empty(0, np.uint16)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=SHARDS))])
        ordered = distinct[np.argsort(shard, kind="stable")].tolist()
        asked = [{"shard": i, **_pack_words(ordered[first:last])} for i, (first, last) in enumerate(zip(bounds, bounds[1:])) if last > first]
        yield pa.RecordBatch.from_pydict({
            "block": [uuid.uuid4().hex],
            "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "lengths": [_pack(lengths.astype(np.int32))],
            "positions": [_pack(words.indices.to_numpy())],
            "shard_of": [_pack(shard)],
            "asked": pa.array([asked], pa.list_(_ASKED))})


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = WordEncoder(ranks), None
        for rows in (batch.slice(first, 64) for batch in batches for first in range(0, batch.num_rows, 64)):
            found = []
            for packed in rows.select(["shard", "lengths", "size", "text"]).to_pylist():
                if packed["shard"] != shard:  # rows come by shard; words of another one don't return
                    encoder.known.clear()
                    shard = packed["shard"]
                found.append([_pack(part) for part in encoder(_unpack_words(packed))])
            yield pa.RecordBatch.from_pydict({
                "block": rows["block"], "shard": rows["shard"],
                "counts": pa.array([counts for counts, _ in found], pa.binary()), "ids": pa.array([ids for _, ids in found], pa.binary())})

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _documents({name: batch[name][row].as_py() for name in batch.schema.names})

    blocks = stored_by(split_words(docs).mapInArrow(
        _block, "block string, doc_ids array<long>, lengths binary, positions binary, shard_of binary,"
                " asked array<struct<shard:int,lengths:binary,size:int,text:binary>>"), "block", "bpe-blocks")
    asked = blocks.select("block", F.explode("asked").alias("asked")).select("block", "asked.*")
    answers = (
        asked.repartition("shard").sortWithinPartitions("shard").mapInArrow(encode_words, "block string, shard int, counts binary, ids binary")
        .groupBy("block").agg(F.collect_list(F.struct("shard", "counts", "ids")).alias("answers"))
    )
    return blocks.drop("asked").join(answers, "block", "left").mapInArrow(lay_out, "doc_id long, token_ids array<int>")


def _documents(block: dict) -> Iterator[pa.RecordBatch]:
    """The documents of one block with their ids, a slice at a time."""
    answers = sorted(block["answers"] or [], key=lambda answer: answer["shard"])
    order = np.argsort(_unpack(block["shard_of"], "u2"), kind="stable")
    counts, ids = (np.concatenate([np.empty(0, np.int32), *(_unpack(a[name], "i4") for a in answers)]) for name in ("counts", "ids"))
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    codes = place[_unpack(block["positions"], "i4")]
    bounds = np.concatenate([[0], np.cumsum(_unpack(block["lengths"], "i4"), dtype=np.int64)])
    sizes = np.concatenate([[0], np.cumsum(counts[codes], dtype=np.int64)])[bounds]
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BATCH_IDS)) - 1)
        last = min(last, len(bounds) - 1)
        tokens, _ = gather(counts, ids, codes[bounds[first]:bounds[last]])
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(block["doc_ids"][first:last], pa.int64()),
            "token_ids": pa.ListArray.from_arrays(pa.array(sizes[first:last + 1] - sizes[first], pa.int32()), pa.array(tokens))})
        first = last


def token_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of every token, by id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def look_up(table: pa.Array, ids: pa.ListArray) -> list[memoryview]:
    """Per list of ids, the table's entries one after another."""
    found = table.take(ids.flatten())
    if not len(found):
        return [memoryview(b"")] * len(ids)
    ends = np.frombuffer(found.buffers()[1], np.int32)[:len(found) + 1]
    data, bounds = memoryview(found.buffers()[2]), ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
    return [data[first:last] for first, last in zip(bounds[:-1], bounds[1:])]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``BATCH_IDS`` token ids at a time, but at least one document."""
    for batch in batches:
        ends = batch["token_ids"].offsets.to_numpy()
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BATCH_IDS, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text_bytes``, what the ``token_ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        for batch in _slices(batches):
            texts = [bytes(text) for text in look_up(table, batch["token_ids"])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text_bytes": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text_bytes binary")


def digest_round_trip(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with each document's number of ids, and the SHA-256 of the ids and of the bytes that
    they decode to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        names = pa.array([b"%d " % i for i in range(len(table))], pa.binary())
        for batch in _slices(batches):
            ids = batch["token_ids"]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "token_ids": ids, "n_tokens": pa.array(np.diff(ids.offsets.to_numpy()), pa.int64()),
                "ids_sha256": [hashlib.sha256(text[:-1]).hexdigest() for text in look_up(names, ids)],
                "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in look_up(table, ids)]})

    return encoded.mapInArrow(run, "doc_id long, token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All ``documents`` encoded and decoded again, as digests."""
    ranks = load_ranks(spark, ranks_path)
    return digest_round_trip(encode(read_table(spark, tables_dir, "documents"), ranks), ranks).drop("token_ids")
