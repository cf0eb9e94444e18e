"""Finding personal data, and the words around it that would give it away after masking.

Four kinds of identifiers are found by pattern: mail addresses, IP addresses, payment cards and
phone numbers. A masked identifier can still be known from words and numbers that only ever stand in
the same texts. How strongly a term reveals an identifier is measured over the whole corpus: the
information that the term gives about it (their pointwise mutual information) as a share of all the
information the identifier holds. Terms that reach ``DISCLOSING``, seen with the identifier in at
least ``LEAST_TEXTS`` different texts, count as personal data wherever they stand. A term is a run of
letters and digits of any length, so a name written without spaces around it is part of a longer one.

Positions count code points from 0, ends are exclusive. Defined results: a null text counts as
empty; a document without findings has none, and keeps its text; repeated rows stay; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import small_side, stored
from strata.sources.tables import read_table

DISCLOSING = 0.95
LEAST_TEXTS = 3
SPANS = "array<struct<start:int,order:int,end:int,value:string>>"
KINDS = ("email", "ip", "card", "phone", "term")

# Each pattern starts at the beginning of a run of its first characters, or where the last match
# ended, and gives nothing back once read: long runs without a match are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for its pattern to be worth trying; quicker to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+"}
#: What stands between terms.
GAPS = r"[^\p{L}\p{N}]+"


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one counts double, from the right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
    summed = F.aggregate(
        F.transform(values, lambda value, i: F.when(i % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0))),
        F.lit(0), lambda total, value: total + value)
    return summed % 10 == 0


def only_valid(spans: Column, kind: str) -> Column:
    """Leaves out matches that can't be what their kind says."""
    return F.filter(spans, lambda span: is_valid(kind, span["value"]))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """The sum up to each number. Long arrays are summed in runs, as adding to an array copies it."""
    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda seen, n: F.concat(seen, F.array(n + F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit(0)))))

    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    runs = F.transform(F.sequence(F.lit(1), F.size(numbers), width), lambda first: sums(F.slice(numbers, first, width)))
    return given(runs, lambda runs: F.flatten(F.zip_with(
        runs, sums(F.transform(runs, lambda run: F.element_at(run, -1))),
        lambda run, end: F.transform(run, lambda n: n + end - F.element_at(run, -1)))))


def spans_of(text: Column, kind: str, pattern: Column) -> Column:
    """All matches as ``(start, order, end, value)``, found from the lengths of what lies between them."""
    pieces = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
                      F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gaps"))

    def located(pieces: Column) -> Column:
        matches = pieces["matches"]
        moves = F.zip_with(F.slice(pieces["gaps"], 1, F.size(matches)), matches, lambda gap, match: gap + F.length(match))
        spans = F.zip_with(given(moves, running_sums), matches, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), match.alias("value")))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPANS))

    return given(pieces, located)


def identifiers(text: Column) -> Column:
    """The valid identifiers of all kinds, by position."""
    found = []
    for kind, pattern in PATTERNS.items():
        spans = F.when(text.rlike(HINTS[kind]), spans_of(text, kind, F.lit(pattern))).otherwise(F.array().cast(SPANS))
        found.append(only_valid(spans, kind))
    return F.array_sort(F.concat(*found))


def terms_of(text: Column) -> Column:
    """The different words and numbers of a text."""
    return F.array_remove(F.array_distinct(F.split(text, GAPS)), "")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (a digest of the text), ``found`` and, for texts with findings, all their ``terms``; stored."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.md5(text.cast("binary")).alias("key"), text.alias("text")).withColumn("found", identifiers(F.col("text")))
    return stored(rows.select("doc_id", "key", "found", F.when(F.size("found") > 0, terms_of(F.col("text"))).alias("terms")), "identifiers")


def candidate_terms(found: DataFrame) -> DataFrame:
    """Pairs of ``identifier`` and ``term`` that may reach ``DISCLOSING``, with their counts; stored.

    A term stands in at least as many documents as it shares with identifiers. Where that alone makes
    it tell too little, it needs no counting over the corpus. Identifiers in fewer than ``LEAST_TEXTS``
    texts have no candidates, so terms are paired only with the others.
    """
    total = found.count()
    values = F.array_distinct(F.transform("found", lambda span: F.lower(span["value"])))
    named = found.where("terms is not null").select("key", F.explode(values).alias("identifier")).groupBy("identifier", "key").agg(F.count("*").alias("rows"))
    named = stored(named, "identifiers-by-text")
    identified = stored(
        named.groupBy("identifier").agg(F.sum("rows").alias("with_identifier"), F.count("*").alias("texts"))
        .where((F.col("texts") >= LEAST_TEXTS) & (F.col("with_identifier") < total)).drop("texts"), "identifiers-in-texts")
    named = stored(named.join(small_side(identified.select("identifier")), "identifier")
                   .groupBy("key").agg(F.first("rows").alias("rows"), F.collect_list("identifier").alias("identifiers")), "texts-to-pair")
    texts = found.select("key", "terms").join(small_side(named), "key").dropDuplicates(["key"])
    together = (
        texts.select("rows", "terms", F.explode("identifiers").alias("identifier")).select("rows", "identifier", F.explode("terms").alias("term"))
        .groupBy("identifier", "term").agg(F.sum("rows").alias("together"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    )
    shared = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    return stored(
        together.join(small_side(identified), "identifier").join(shared, "term")
        .where(disclosure(total) >= DISCLOSING).drop("with_term", "texts"), "terms-beside")


def disclosure(total: int) -> Column:
    """The share of what an identifier holds that a term gives away, from their counts in ``total`` documents."""
    shared = F.least("together", "with_term", "with_identifier")
    gained = F.log2(shared * F.lit(float(total)) / (F.col("with_term") * F.col("with_identifier")))
    return gained / F.log2(F.lit(float(total)) / F.col("with_identifier"))


def term_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Per text (``key``) with disclosing words: where they stand."""
    candidates = candidate_terms(found)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.md5(text.cast("binary")).alias("key"), text.alias("text"))
    words = keyed.select("key", F.explode(terms_of(F.col("text"))).alias("term"))
    held = stored(words.join(small_side(candidates.select("term").distinct()), "term"), "terms-held")
    spread = held.groupBy("term").agg(F.count("*").alias("with_term"))
    terms = candidates.join(spread, "term").where(disclosure(found.count()) >= DISCLOSING).select("term").distinct()
    held = stored(held.join(small_side(stored(terms, "disclosing")), "term").groupBy("key").agg(F.collect_set("term").alias("terms")), "texts-with-terms")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return keyed.join(small_side(held), "key").select("key", spans_of(F.col("text"), "term", pattern).alias("terms")) \
        .groupBy("key").agg(F.first("terms").alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``found`` (identifiers) and ``spans`` (also disclosing terms), by position."""
    found = find_identifiers(docs)
    terms = stored(term_spans(docs, found), "term-spans")
    clear = lambda span: ~F.exists("found", lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))
    return found.drop("terms").join(small_side(terms), "key", "left").select(
        "doc_id", "key", "found",
        F.when(F.col("terms").isNull(), F.col("found")).otherwise(F.array_sort(F.concat("found", F.filter("terms", clear)))).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with every finding replaced by its kind in brackets, such as ``[EMAIL]``."""
    text = F.coalesce("text", F.lit(""))
    spans = find_personal_data(docs).where(F.size("spans") > 0).groupBy("key").agg(F.first("spans").alias("spans"))
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["text"], kept, F.element_at(labels, span["order"] + 1)).alias("text")))

    done = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                       lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    masked = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.md5(text.cast("binary")).alias("key")).join(spans, "key", "left")
    return masked.select(F.when(F.col("spans").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", done)).alias("doc")).select("doc.*")


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["order"] + 1), s["start"], s["end"])), ",")


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind, a digest of the identifiers, all spans."""
    orders = F.transform("found", lambda span: span["order"])
    counts = [(F.size("found") - F.size(F.array_remove(orders, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(written("found"), 256).alias("base_sha256"), written("spans").alias("spans"))
