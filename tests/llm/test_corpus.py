"""The corpus operators on small rows, most of them odd, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import bpe, disclosure, exact_dedup, fingerprints, kneser_ney, mixing, ngram_join, packing, page_text, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, part int"


def words(n: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, nulls, repeated rows, a long text, rare characters."""
    near = words(200).replace("w100 ", "changed ")
    texts = [words(200), words(200), near, words(150, 900), None, "", " \t\n", "a b\tc", "ab c", "x" * 30_000,
             "naïve 🎈 text with 'll and \U00010d40 12345 !!", words(60_000, 5_000)]
    made = [(i, text, None if i == 3 else "en", None if i % 5 == 0 else f"s{i % 3}", 0, "clash", 1) for i, text in enumerate(texts)]
    return made + [made[3], (None, "no id", "en", "s1", 0, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    squeeze = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    got = exact_dedup.mark_duplicates(docs).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(text.encode()).hexdigest(): sorted(group) for text, group in groups.items()}
    for row in got:
        assert row.keep_id == by_hash[row.text_sha256][0][3] and row.group_size == len(by_hash[row.text_sha256])
    assert sum(row.kept for row in got) == len(groups)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_duplicates(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def reshared(sizes: list[int], weights: list[int]) -> list[float]:
    """Shares by weight, limited to three times the size, the excess reshared until none is left."""
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if rest * weights[i] / total > 3 * sizes[i]}
        for i in full or free:
            targets[i] = 3.0 * sizes[i] if full else rest * weights[i] / total
        rest -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def test_mixing_meets_targets(spark, docs, empty):
    sizes = {"a": 40, "b": 2_000, "c": 100, "d": 900, None: 10}
    made = spark.createDataFrame([(i, "one two", source) for source, n in sizes.items() for i in range(n // 2)],
                                 "doc_id long, text string, source string")
    expected = dict(zip(sizes, reshared(list(sizes.values()), [1, 2, 3, 1, 2])))
    plan = mixing.with_copies(mixing.size_documents(made), mixing.plan_sources(mixing.size_documents(made)))
    got = plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    for row in got:
        assert row.target == pytest.approx(expected[row.source]) and row.taken == pytest.approx(row.target, rel=0.05, abs=4) and row.most <= 3
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0


def test_ngram_join_links(docs, rows, empty):
    def shingles(text):
        parts = (text or "").split()
        return {tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()

    sets = {text or "": shingles(text) for _, text, *_ in rows}
    expected = {one: sum(other != one and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for other, b in sets.items()) for one, a in sets.items()}
    got = ngram_join.similar_documents(docs).collect()
    assert sorted((row.doc_id or -1, row.links) for row in got) == sorted((doc_id or -1, expected[text or ""]) for doc_id, text, *_ in rows)
    assert {row.class_id for row in got if row.doc_id in (0, 1, 2)} == {0}
    assert ngram_join.drop_similar(docs).columns == docs.columns
    assert ngram_join.similar_documents(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """A chain of near copies, larger than a block, stays one class with all its links."""
    texts = [" ".join(f"v{j}" if j != i * 6 else f"z{i}" for j in range(120)) for i in range(18)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(ngram_join.similar_documents(made).collect())
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    assert sorted(ngram_join.similar_documents(made).collect()) == whole
    assert len({row.class_id for row in whole}) == 1


def test_bpe_matches_the_reference_encoder(spark, docs, rows, empty):
    ranks = tokens.load_ranks(spark)
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks)
    expected = sorted((doc_id or -1, plain.encode_ordinary(text or "")) for doc_id, text, *_ in rows)
    assert sorted((row.doc_id or -1, row.token_ids) for row in encoded.collect()) == expected
    decoded = sorted((row.doc_id or -1, bytes(row.text_bytes)) for row in bpe.decode(encoded, ranks).collect())
    assert decoded == sorted((doc_id or -1, (text or "").encode()) for doc_id, text, *_ in rows)
    assert bpe.encode(empty, ranks).count() == 0


def test_packing_loses_nothing(spark, docs, rows, empty):
    ranks = tokens.load_ranks(spark)
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces: dict[int, dict[int, list[int]]] = {}
    for row in packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks, 256).collect():
        ids, places = (np.frombuffer(row[name], "<i4") for name in ("input_ids", "position_ids"))
        assert len(ids) == 256 and (ids[row.cumulative_lengths[-1]:] == packing.PADDING).all()
        for first, last, doc, offset in zip(row.cumulative_lengths, row.cumulative_lengths[1:], row.doc_ids, row.doc_offsets):
            assert places[first:last].tolist() == list(range(last - first))
            pieces.setdefault(doc, {})[offset] = ids[first:last].tolist()
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            assert [i for _, piece in sorted(pieces.get(doc_id, {}).items()) for i in piece] == plain.encode_ordinary(text or "")
    assert packing.pack(empty, ranks).count() == 0


def test_best_fit_places_like_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 65, 500)
    room: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(64 - length)
    found = packing.best_fit(lengths, 64)
    assert sorted(64 - int(lengths[row].sum()) for row in found) == sorted(room)


#: Made-up identifiers and text that only looks like them.
LOOKALIKES = ["a@b.c d%x@e.f", "é x@y@z.com 1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112 +1 (487) 555-7209. +12 ",
              "a" * 5_000 + "@", "1" * 5_000, "+1" + "(" * 2_000, "x.y@z..com a@b.c-d.e@f.g.h", None, "🎈 q@w.e 4111111111111111", "+1+1+1234567890 12"]


def plain_identifiers(text: str) -> list[tuple]:
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    found = []
    for kind, pattern in enumerate(patterns):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in match[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn or kind == 3 and 10 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_identifiers(spark, docs, empty):
    made = spark.createDataFrame(list(enumerate(LOOKALIKES)), "doc_id long, text string")
    for row in disclosure.find_identifiers(made).collect():
        assert [(s.start, s.order, s.end) for s in row.found] == plain_identifiers(LOOKALIKES[row.doc_id] or "")
    assert disclosure.find_personal_data(docs).count() == docs.count()
    assert disclosure.find_personal_data(empty).count() == 0


def test_many_identifiers_in_one_text(spark):
    """Made-up addresses, too many for their positions to be summed up in one run."""
    text = "x ".join(f"user{i}@example.com " for i in range(20_000))
    made = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = disclosure.find_identifiers(made).first().found
    assert [(s.start, s.order, s.end) for s in found] == plain_identifiers(text)


def test_all_words_and_numbers_are_candidates(spark):
    """A made-up note with words near an identifier and far from it."""
    text = "Kim " + "a" * 40 + " 4711 " + "b" * 59 + " jo@example.com " + "c" * 50 + " " + "d" * 30
    made = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert {"Kim", "4711", "a" * 40, "b" * 59, "c" * 50, "d" * 30} <= set(disclosure.find_identifiers(made).first().terms)


def test_short_and_distant_terms_give_an_identifier_away(spark):
    """Made-up letters with a name and a staff number at their head and the address at their end."""
    rest = "writes about lunch " * 10
    texts = [f"Kim 4711 {rest}{i} jo@example.com" for i in range(4)] + [f"Ann {rest}{i}" for i in range(40)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {row.doc_id: row.text for row in disclosure.sanitise(made).collect()}
    assert clean[0] == f"[TERM] [TERM] {rest}0 [EMAIL]" and clean[9] == texts[9]


def test_words_that_give_an_identifier_away(spark):
    """Made-up notes: one nickname only ever stands beside one address."""
    texts = [f"note {i} from Zebulon mail jo@example.com about lunch" for i in range(4)] + [f"note {i} about lunch from somebody by mail" for i in range(40)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {row.doc_id: row.text for row in disclosure.sanitise(made).collect()}
    assert clean[0] == "note 0 from [TERM] mail [EMAIL] about lunch" and clean[9] == texts[9]


def test_main_text(spark):
    page = ('<header><h1>Site</h1></header><div id="w"><div class="menu"><a href=1>Home</a></div><div class="cookie-notice">We use cookies, ok.</div>'
            '<div class="post"><h1>The title</h1><div class="entry"><p>First paragraph, with words, and more.<p>Second &amp; longer\n one, with words; and others.'
            '<ul><li>One item<li>Two items</ul><p>Short.</div></div><div class="comments"><p>I think, that this is great, really.</p></div>'
            "<script>var a='</p>';</script><aside><p>Side, bar, text.</p></aside></div><footer>x</footer>")
    expected = "The title\n\nFirst paragraph, with words, and more.\n\nSecond & longer one, with words; and others.\n\nOne item\n\nTwo items\n\nShort."
    made = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (None, "w", "<p>a<"), (1, "u", page)], "page_id long, url string, html string")
    got = {row.url: (row.text, row.n_chars) for row in page_text.extract_text(made).collect()}
    assert got == {"u": (expected, len(expected)), None: ("", 0), "v": ("", 0), "w": ("a<", 2)}
    assert page_text.extract_text(made.limit(0)).count() == 0


PARAGRAPH = "<p>A sentence of some length, with a clause, that tells a part of the story; and then it ends.</p>"
SENTENCE = PARAGRAPH[3:-4]


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><h1>Title</h1>{0}{0}<div class="sidebar"><p>Other, short.</p></div></div>',
    '<form action="page.aspx"><div><h1>Title</h1>{0}{0}</div></form>',
    '<article><h1>Title</h1>{0}<section id="discussion">{0}</section></article>',
    '<article><h1>Title</h1>{0}<section id="related-work">{0}</section></article>',
])
def test_names_of_furniture_on_parts_of_an_article(page):
    assert page_text.main_text(page.format(PARAGRAPH)) == f"Title\n\n{SENTENCE}\n\n{SENTENCE}"


@pytest.mark.parametrize("page", [
    '<article><h1>Title</h1>{0}{0}</article><div class="comments">' + "{0}" * 9 + "</div>",
    '<div class="post"><h1>Title</h1>{0}{0}<section id="comments">' + "{0}" * 9 + "</section></div>",
    '<article><h1>Title</h1>{0}<form class="signup">{0}<input></form><div class="cookie-notice">{0}{0}</div>{0}</article>',
    '<article><h1>Title</h1><svg width="1" viewBox="0 0 1 1"/>{0}<svg><text>Axis</text></svg>{0}</article>',
    '<article><h1>Title</h1>{0}<div class="advert"><form>{0}</form></div></form></div></section>{0}</article>',
])
def test_furniture_goes_whatever_its_size(page):
    assert page_text.main_text(page.format(PARAGRAPH)) == f"Title\n\n{SENTENCE}\n\n{SENTENCE}"


def test_formulas_are_text():
    page = f"<article><h1>Title</h1>{PARAGRAPH}<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds.</p></article>"
    assert page_text.main_text(page) == f"Title\n\n{SENTENCE}\n\nSo a=2 holds."


def test_a_wrapper_without_a_heading_stays():
    assert page_text.main_text(f'<form><div class="page widget">{PARAGRAPH * 3}</div></form>') == "\n\n".join([SENTENCE] * 3)


def test_time_grows_with_length_not_depth():
    def seconds(tags: int) -> float:
        start = time.process_time()
        assert page_text.main_text("<h1>Deep</h1>" + "<div>word " * tags + "</div></p>" * tags).startswith("Deep")
        return time.process_time() - start

    assert seconds(40_000) < 20 * seconds(4_000) + 1


@pytest.mark.parametrize("tag", ["div", "section"])
def test_article_in_unequal_parts(tag):
    """Both parts stay, and a list of links beside them goes."""
    page = (f'<body><div><ul><li><a href="1">Home</a><li><a href="2">News</a></ul></div><div class="content"><{tag}><h1>Title</h1>{PARAGRAPH * 8}</{tag}>'
            f"<{tag}>{PARAGRAPH * 2}</{tag}></div></body>")
    assert page_text.main_text(page) == "\n\n".join(["Title"] + [SENTENCE] * 10)


def test_fingerprints(spark, docs, rows, empty):
    order = sorted(((-doc_id if doc_id is not None else 2**63, hashlib.md5((text or "").encode()).hexdigest(), text or "") for doc_id, text, *_ in rows))
    expected = []
    for i, (doc, _, text) in enumerate(order):
        half, after = len(text) // 2, order[(i + 1) % len(order)][2]
        expected.append((-doc if doc < 2**62 else -1, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()))
    got = fingerprints.fingerprint_edits(docs).collect()
    assert sorted((-1 if row.doc_id is None else row.doc_id, row.n_chars, row.edited_sha256) for row in got) == sorted(expected)
    prints = {row.doc_id: row for row in got}
    assert prints[0].fingerprint == prints[1].fingerprint and prints[1].near_next == 1 and prints[0].near_edited < 1
    assert sorted(fingerprints.similar_documents(docs).collect(), key=str) == sorted(ngram_join.similar_documents(docs).collect(), key=str)
    assert fingerprints.fingerprint_edits(empty).count() == fingerprints.similar_documents(empty).count() == 0


def test_fingerprints_link_all_similar_texts(spark):
    """Every text of a chain is similar to its neighbours only, so no single text leads to all links."""
    texts = [words(200, 12 * i) for i in range(12)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(range(12 * i, 12 * i + 196)) for i in range(12)]
    expected = [(i, 0, sum(other is not own and len(own & other) >= 0.8 * len(own | other) for other in sets)) for i, own in enumerate(sets)]
    assert sorted(map(tuple, fingerprints.similar_documents(made).collect())) == expected


def test_long_unrelated_texts_are_not_alike():
    prints = fingerprints.Fingerprinter()([words(300_000), words(300_000, 1_000_000)])
    assert fingerprints.likeness(prints[:1], prints[1:])[0] < 0.02


def test_quality_model(spark, docs, empty):
    """Made-up prose is kept and symbol noise goes; odd rows don't stop the model."""
    draw = np.random.default_rng(2)
    prose = lambda: " ".join(draw.choice(["the", "then", "there", "other", "heat", "neat", "eaten"], 80))
    made = [(i, prose(), "en") for i in range(60)] + [(100 + i, "#@$ %%& *(! " * 30, "en") for i in range(5)] + [(200, prose(), "xx"), (201, None, None), (202, "", "en")]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)], "doc_id long")
    kept = {row.doc_id for row in kneser_ney.drop_surprising(table, trusted).collect()}
    assert kept == {*range(60), 200, 201, 202}
    assert kneser_ney.drop_surprising(docs, trusted).columns == docs.columns
    assert kneser_ney.surprises(empty, trusted).count() == 0


def test_probabilities_of_a_context_sum_to_one(spark):
    grams = [g for word in "abab abba baab aabb".split() for g in kneser_ney.ngrams(word)]
    counts = spark.createDataFrame([("en", g, grams.count(g)) for g in set(grams)] + [("en", "  " + a + b, 0) for a in "ab" for b in "ab " if "  " + a + b not in grams],
                                   "lang string, gram string, count long")
    context = kneser_ney.score_grams(counts).where("substring(gram, 1, 3) = '   '").agg(F.sum(F.exp("logp"))).first()[0]
    assert 0.8 < context <= 1.0 + 1e-9  # the rest is held back for characters never seen


def test_toxicity_on_held_out_documents(spark, data_root, docs, empty):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.score_document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = scored.where("held_out").select("toxic", "predicted").toPandas()
    assert (held.toxic == held.predicted).mean() > 0.95
    model = toxicity.Model(np.zeros(toxicity.BUCKETS, dtype=np.float32), -2.0)
    assert toxicity.score(docs, model).count() == docs.count() and toxicity.score(empty, model).count() == 0
