"""The whole corpus pipeline, and the columns that its stages return."""

from __future__ import annotations

import tempfile

import pytest
from strata.llm import disclosure, exact_dedup, kneser_ney, mixing, ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _key int, id string, key string, hash array<int>, text_hash long, sha int, doc string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up stories with exact and near copies, null, empty and repeated rows, and clashing column names."""
    story = lambda i: " ".join(f"the {word} of day {i * 7 + j} went well and" for j, word in enumerate("sun moon rain wind snow fog hail dew frost ice".split()))
    texts = [story(i) for i in range(12)] + [story(0), story(1) + " again", story(2).replace(" ", "  "), None, None, "", "write to Kim kim@example.com"]
    rows = [(i, text, "en", f"s{i % 2}", 0, f"id{i}", i, "x", "y", [i], i, i, "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA)


@pytest.mark.parametrize("stage", [
    exact_dedup.drop_duplicates, ngram_join.drop_similar, mixing.mix, disclosure.sanitise,
    lambda docs: kneser_ney.drop_surprising(docs, docs.where("doc_id < 12").select("doc_id"))])
def test_stages_keep_every_column(docs, stage):
    kept = stage(docs)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    expected = {str(row) for row in docs.drop("text").collect()}
    got = [str(row) for row in kept.drop("text").collect()]
    assert got and set(got) <= expected
