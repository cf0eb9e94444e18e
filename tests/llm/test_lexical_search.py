"""Lexical search against a plain index of all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import lexical_search

DOCS = "doc_id long, text string, item_id string, rank int"
ITEMS = "item_id long, text string, doc_id int"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(lexical_search.TERM, re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")))


def plain(docs: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    held = [(doc[0], terms(doc[1])) for doc in docs]
    number, total = sum(bool(counts) for _, counts in held), sum(sum(counts.values()) for _, counts in held)
    asked: dict[int, Counter] = {}
    for item, text, _ in items:
        if item is not None:
            asked[item] = asked.get(item, Counter()) + terms(text)
    found = set()
    for item, wanted in asked.items():
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * number // total
            score = sum(
                repeats * math.floor(1000 * math.log((2 * number + 2) / (2 * sum(term in other for _, other in held) + 1)))
                * (10**9 * counts[term] // (1000 * counts[term] + 12 * m)) for term, repeats in wanted.items() if term in counts)
            scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found |= {(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scores)[:best], 1) if row[0]}
    return found


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with repeated words, rare characters, ties, nulls and repeated rows."""
    draw = np.random.default_rng(8)
    vocabulary = ["the", "The", "sun", "sunny", "ÉTÉ", "été", "12", "x y", "東京", "\U00010d40", "it's", "a-b", "ABC"]
    texts = [" ".join(draw.choice(vocabulary, draw.integers(1, 30))) for _ in range(60)]
    texts += [texts[3], None, "", "..., !", "sun\tsun\x00sun", "the " * 20_000 + "sunny", "unrelated"]
    docs = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "the sun", None, None)]
    items = [(1, "The SUN, the sunny été", 3), (2, "東京 12 12 abc", 3), (3, None, 3), (4, "?", 3), (5, "nowhere", 3), (6, "it's a-b", 3),
             (6, "sun", 3), (None, "sun", 3)]
    return docs, items


@pytest.mark.parametrize("at_once", [lexical_search.TERMS_AT_ONCE, 4])
def test_ranks_like_a_plain_index(spark, tables, monkeypatch, at_once):
    """Also when the items need several passes."""
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "CELLS", 20)
    docs, items = tables
    got = lexical_search.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 7)
    assert {tuple(row) for row in got.collect()} == plain(docs, items, 7)


def test_empty_tables(spark, tables):
    docs, items = spark.createDataFrame(tables[0], DOCS), spark.createDataFrame(tables[1], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
