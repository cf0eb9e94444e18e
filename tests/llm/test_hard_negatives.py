"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, source string"


def plain(rows: list[tuple], anchors: set[int], positives: int, negatives: int) -> set[tuple]:
    used = [(i, label, v) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in used:
        if anchor not in anchors:
            continue
        scored = sorted((-int(sum(x * y for x, y in zip(vector, v))), i, other) for i, other, v in used if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            near = [row for row in scored if row[2] != label and -30 * score <= -100 * row[0] <= -90 * score][:negatives]
            found |= {(anchor, positive, rank, i, -score, -other) for rank, (other, i, _) in enumerate(near, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around their label's centre, with ties, copies and faulty rows."""
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 60, (3, 12))
    made = [(i, i % 3, [float(x) for x in centres[i % 3] + draw.integers(-30, 30, 12)], "s") for i in range(400)]
    made += [(400 + i, i % 3, made[7][2], None) for i in range(40)]
    faulty = [[1.0, None], [float("nan")] * 12, [float("inf")] * 12, None, [], [3.0, 4.0]]
    return made + [(500 + i, 1, vector, "s") for i, vector in enumerate(faulty)] + [(600, None, made[0][2], "s"), (None, 1, made[0][2], "s")]


@pytest.mark.parametrize("components", [hard_negatives.TILE_COMPONENTS, 12 * 50])
def test_finds_what_a_plain_search_finds(spark, rows, monkeypatch, components):
    monkeypatch.setattr(hard_negatives, "TILE_COMPONENTS", components)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0, 3, 4)
    assert {tuple(row) for row in got.collect()} == plain(rows, {i for i, *_ in rows if i is not None and i % 4 == 0}, 3, 4)


def test_bounds_rule_rows_out_but_never_the_best():
    """Vectors whose segments are nearly even are decided by their means."""
    import pyarrow as pa

    draw = np.random.default_rng(6)
    values = np.repeat(draw.integers(-50, 50, (2000, 8)), 8, axis=1) + draw.integers(0, 2, (2000, 64))
    rows = hard_negatives.Vectors(pa.chunked_array([pa.array(values.astype(float).tolist())]), 64)
    pool = hard_negatives.possible_rows(rows, rows, 0, np.arange(2000), [(-math.inf, math.inf)], 5)
    assert len(pool) < 200 and set(np.argsort(-(values @ values[0]))[:5]) <= set(pool)


def test_empty_tables(spark, rows):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 4 == 0).count() == 0
    assert hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
