"""A quality classifier: how well a language model of trusted text predicts a document.

The model is an interpolated modified Kneser-Ney model over characters within words, one per
language, trained on every trusted document. Its count tables and the n-grams to score are joined in
Spark, spread over all executors by language and n-gram, so neither has to fit on one machine.

1. Documents are stored in blocks of one language, each with its distinct n-grams and how often
   trusted texts have them.
2. Counts of all blocks are summed; the model gives every n-gram of the corpus a probability.
3. Each block gets the probabilities of its own n-grams back and scores its documents. Blocks are
   stored in buckets, so that their texts needn't travel for this.

A document is rejected when its surprise (mean negative log-probability per character) exceeds
its language's limit, which lies as far above the trusted texts' median as ``WIDTH`` times the
distance from there to their ``UPPER`` quantile. Short texts vary more, and get room accordingly.

Defined results: documents without words, and documents of a language without trusted texts, have
no surprise and are kept. A null language is a language of its own; repeated rows stay; an empty
table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import small_side, stored, stored_by
from strata.sources.tables import read_table

ORDER = 4
#: Most characters in a block, unless a single text has more.
BLOCK_CHARS = 4_000_000
UPPER, WIDTH = 0.9, 12.0
#: The limit for a text of n characters is widened by a share of (SHORT / n) ** 0.5.
SHORT = 100


def ngrams(word: str) -> list[str]:
    """One n-gram per character of the word and one for its end, each with what comes before."""
    padded = " " * (ORDER - 1) + word + " "
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers documents by language; a language's block goes out when it, or all held text, is large enough."""
    held: dict[str, list[tuple]] = defaultdict(list)
    chars: Counter[str] = Counter()
    for rows in (batch.slice(first, 500) for batch in batches for first in range(0, batch.num_rows, 500)):
        for lang, *row in zip(*(rows[c].to_pylist() for c in ("lang", "doc_id", "text", "trusted", "text_hash"))):
            held[lang].append(row)
            chars[lang] += len(row[1])
            if chars[lang] >= BLOCK_CHARS:
                yield _one_block(lang, held.pop(lang))
                del chars[lang]
        while chars.total() >= 4 * BLOCK_CHARS:
            lang = max(chars, key=chars.get)
            yield _one_block(lang, held.pop(lang))
            del chars[lang]
    for lang, rows in held.items():
        yield _one_block(lang, rows)


def _one_block(lang: str, rows: list[tuple]) -> pa.RecordBatch:
    """A block's documents, its distinct n-grams and their counts in trusted texts."""
    words: Counter[str] = Counter()
    seen: set[str] = set()
    for _, text, trusted, _ in rows:
        words.update(text.split()) if trusted else seen.update(text.split())
    counts: dict[str, int] = defaultdict(int)
    for word, count in words.items():
        for gram in ngrams(word):
            counts[gram] += count
    for word in seen - words.keys():
        for gram in ngrams(word):
            counts[gram] += 0
    texts = pa.array([row[1] for row in rows], pa.string())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("text", pa.string())]), options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as out:
        out.write_batch(pa.RecordBatch.from_arrays([texts], names=["text"]))
    return pa.RecordBatch.from_pydict({
        "block": [uuid.uuid4().hex], "lang": pa.array([lang], pa.string()),
        "doc_ids": pa.array([[row[0] for row in rows]], pa.list_(pa.int64())),
        "trusted": pa.array([[row[2] for row in rows]], pa.list_(pa.bool_())),
        "hashes": pa.array([[row[3] for row in rows]], pa.list_(pa.int64())),
        "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
        "grams": pa.array([list(counts)], pa.list_(pa.string())),
        "counts": pa.array([list(counts.values())], pa.list_(pa.int64()))})


def store_blocks(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """All documents in blocks; ``trusted_ids`` names the documents to learn from."""
    known = trusted_ids.select(F.col("doc_id").cast("long").alias("known")).where("known is not null").distinct()
    known = small_side(stored(known, "trusted-ids"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.join(known, F.col("doc_id") == F.col("known"), "left").select("lang", "doc_id", "text", F.col("known").isNotNull().alias("trusted"),
                                                                                    F.xxhash64("text").alias("text_hash"))
    return stored_by(rows.mapInArrow(_block, "block string, lang string, doc_ids array<long>, trusted array<boolean>, hashes array<long>, texts binary,"
                                          " grams array<string>, counts array<long>"), "block", "quality-blocks")


def gram_counts(blocks: DataFrame) -> DataFrame:
    """Every n-gram of the corpus with its count in trusted texts, by language."""
    pairs = blocks.select("lang", F.explode(F.arrays_zip("grams", "counts")).alias("g"))
    return stored(pairs.groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("count")), "quality-counts")


def discounted(counts: DataFrame) -> DataFrame:
    """Adds the modified Kneser-Ney discount that each count loses, by language."""
    number = [F.sum((F.col("count") == i).cast("double")) for i in (1, 2, 3, 4)]
    rates = counts.groupBy("lang").agg(*[n.alias(f"n{i}") for i, n in enumerate(number, 1)])
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    loss = lambda i: F.coalesce(F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), i - (i + 1) * share * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")))), F.lit(0.75))
    rates = rates.select("lang", F.when(F.col("n1") > 0, F.array(*[loss(i) for i in (1, 2, 3)])).otherwise(F.array(*[F.lit(0.75)] * 3)).alias("losses"))
    return counts.join(small_side(rates), "lang").withColumn("loss", F.element_at("losses", F.least("count", F.lit(3)).cast("int"))).drop("losses")


def score_grams(corpus: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and ``logp``, the log-probability of the n-gram's last character."""
    tables = [corpus.where("count > 0")]
    for _ in range(ORDER - 1):  # lower orders count the different characters seen before an n-gram
        shorter = tables[0].groupBy("lang", F.substring("gram", 2, ORDER).alias("gram")).agg(F.count("*").alias("count"))
        tables.insert(0, stored(shorter, "quality-counts"))
    letters = tables[0].groupBy("lang").agg((F.count("*") + 1).alias("letters"))
    scored = None
    for order, table in enumerate(tables, 1):
        seen = discounted(table)
        contexts = seen.groupBy("lang", F.substring("gram", 1, order - 1).alias("context")).agg(
            F.sum("count").alias("total"), (F.sum("loss") / F.sum("count")).alias("spared"))
        wanted = corpus.select("lang", F.substring("gram", ORDER + 1 - order, order).alias("gram")).distinct()
        own = wanted.join(seen, ["lang", "gram"], "left").withColumn("context", F.substring("gram", 1, order - 1))
        own = own.join(contexts, ["lang", "context"], "left").drop("context")
        if scored is None:
            lower = own.join(letters, "lang").withColumn("lower", 1 / F.col("letters"))
        else:
            lower = own.withColumn("rest", F.substring("gram", 2, order)).join(
                scored.select("lang", F.col("gram").alias("rest"), F.col("p").alias("lower")), ["lang", "rest"])
        p = F.coalesce((F.col("count") - F.col("loss")) / F.col("total"), F.lit(0.0)) + F.coalesce("spared", F.lit(1.0)) * F.col("lower")
        scored = stored(lower.select("lang", "gram", p.alias("p")), "quality-scores")
    return scored.select("lang", "gram", F.log("p").alias("logp"))


def _surprise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean negative log-probability per character for the documents of whole blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch[name][row] for name in batch.schema.names}
            known = dict(zip(block["grams"].values.to_pylist(), block["logps"].values.to_pylist())) if block["grams"].is_valid else {}
            sums: dict[str, float] = {}
            surprise, sizes = [], []
            for text in pa.ipc.open_stream(block["texts"].as_py()).read_all()["text"].to_pylist():
                words = text.split()
                for word in words:
                    if word not in sums:
                        sums[word] = sum(map(known.__getitem__, ngrams(word))) if known else 0.0
                size = sum(map(len, words)) + len(words)
                sizes.append(size)
                surprise.append(-sum(map(sums.__getitem__, words)) / size if known and size else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"].as_py(), pa.int64()), "lang": pa.array([block["lang"].as_py()] * len(sizes), pa.string()),
                "trusted": pa.array(block["trusted"].as_py(), pa.bool_()), "text_hash": pa.array(block["hashes"].as_py(), pa.int64()), "size": pa.array(sizes, pa.int64()),
                "surprise": pa.array(surprise, pa.float64())})


def surprises(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, ``trusted``, ``text_hash``, ``size`` in characters and ``surprise``; stored."""
    blocks = store_blocks(docs, trusted_ids)
    logps = score_grams(gram_counts(blocks))
    asked = blocks.select("block", "lang", F.explode("grams").alias("gram"))
    answers = asked.join(logps, ["lang", "gram"]).groupBy("block").agg(F.collect_list("gram").alias("grams"), F.collect_list("logp").alias("logps"))
    return stored(blocks.select("block", "lang", "doc_ids", "trusted", "hashes", "texts").join(answers, "block", "left").mapInArrow(
        _surprise, "doc_id long, lang string, trusted boolean, text_hash long, size long, surprise double"), "surprises")


def judge(scored: DataFrame) -> DataFrame:
    """Adds each language's ``limit`` for texts of that size, and whether the document is ``kept``."""
    quantiles = F.percentile_approx("surprise", [0.5, UPPER], 10_000)
    limits = scored.where("trusted and surprise is not null").groupBy("lang").agg(quantiles.alias("q"))
    limit = F.col("q")[0] + (F.col("q")[1] - F.col("q")[0]) * WIDTH * (1 + F.sqrt(SHORT / F.greatest("size", F.lit(1))))
    return (
        scored.join(small_side(limits), "lang", "left").withColumn("limit", limit)
        .withColumn("kept", F.coalesce(F.col("surprise") <= F.col("limit"), F.lit(True))).drop("q")
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of documents that people labelled as good."""
    return labels.where("quality = 1").select("doc_id")


def drop_surprising(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The documents that the model keeps, with all their columns."""
    rejected = judge(surprises(docs, trusted_ids)).where("not kept").select(
        F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("text_hash").alias("hash")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    return keyed.join(small_side(stored(rejected, "rejected")), ["id", "hash"], "left_anti").select("doc.*")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` judged by a model of those labelled as good."""
    trusted = trusted_documents(read_table(spark, tables_dir, "labels"))
    judged = judge(surprises(read_table(spark, tables_dir, "documents"), trusted))
    return judged.select("doc_id", "lang", "size", F.exp("surprise").alias("perplexity"), F.exp("limit").alias("limit"), "kept")
