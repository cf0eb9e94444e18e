"""Harmonic packing: every id in one place, full sequences, and ids as the whole text gives them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import harmonic_packing

SCHEMA = "doc_id long, text string, length string, start int"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of many lengths, among them null, empty, repeated, very long and oddly written ones."""
    draw = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in draw.integers(0, 99, n)) for n in draw.integers(1, 2500, 120)]
    texts += [None, "", " \n ", "word " * 60_000, "x" * 9_000, texts[0], "It's 'sunny', isn't it?! <|endoftext|> J̌A a≠b ΟΔΟΣ. ”. é,",
              "tab\tand\x1cnext line\r\n\n\nend."]
    return [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, "no id", None, None)]


@pytest.mark.parametrize("capacity", [4096, 256])
def test_packing_loses_nothing_and_pads_little(spark, definition, rows, capacity):
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    expected = {doc_id: plain.encode(text or "", add_special_tokens=False).ids + [harmonic_packing.END] for doc_id, text, *_ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in harmonic_packing.pack(spark.createDataFrame(rows, SCHEMA), definition, capacity).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.length == len(ids) > 0 and row.doc_tokens == len(expected[row.doc_id])
        pieces[row.doc_id].append((row.start, ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert {doc_id: [i for _, ids in sorted(found) for i in ids] for doc_id, found in pieces.items()} == expected
    padding = 0
    for found in sequences.values():
        found.sort()
        ends = np.cumsum([length for _, length in found])
        assert [offset for offset, _ in found] == [0, *ends[:-1]] and ends[-1] <= capacity
        padding += capacity - ends[-1] if ends[-1] & (ends[-1] - 1) else 0
    assert padding < 0.02 * sum(map(len, expected.values()))


def test_sequences_take_a_fixed_number_of_pieces():
    sizes = np.array([1360, 50] * 7 + [4090])
    pieces = harmonic_packing.cut(sizes, 4096)
    assert sorted(pieces[harmonic_packing.LENGTH]) == sorted(sizes)
    full, sequence, left = harmonic_packing.full_sequences(np.concatenate([pieces, np.zeros((2, 15), np.int64)]), 4096)
    assert np.bincount(sequence).tolist() == [1, 3, 3] and full[harmonic_packing.LENGTH].tolist() == [4090] + [1360] * 6
    assert sorted(left[harmonic_packing.LENGTH]) == [50] * 7 + [1360]


def test_empty_table(spark, definition):
    assert harmonic_packing.pack(spark.createDataFrame([], SCHEMA), definition).count() == 0
