"""Parsing of text into declared types."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest

from strata.plans.staging import conform_text_lines
from strata.sources.conform import Declared, parse_text

TIME = dt.datetime(2020, 2, 29, 23, 59, 59, 120000)


@pytest.mark.parametrize("declared, text, expected", [
    ("int", " 42 ", 42), ("int", "-7", -7), ("int", "+7", 7), ("int", "100", 100), ("int", "5.00", 5), ("int", "0", 0), ("int", "0.0", 0), ("int", "10.", 10),
    ("int", "5.01", "precision"), ("int", "2147483647", 2147483647), ("int", "2147483648", "precision"), ("int", "9" * 60, "precision"),
    ("int", "", "type"), ("int", "1e3", "type"), ("int", "4 2", "type"), ("int", ".", "type"), ("int", "NaN", "type"), ("int", None, "required"),
    ("decimal(5,2)", "123.45", decimal.Decimal("123.45")), ("decimal(5,2)", "123.4500", decimal.Decimal("123.45")),
    ("decimal(5,2)", ".5", decimal.Decimal("0.50")), ("decimal(5,2)", "100", decimal.Decimal(100)), ("decimal(5,2)", "0001", decimal.Decimal(1)),
    ("decimal(5,2)", "123.455", "precision"), ("decimal(5,2)", "1000", "precision"), ("decimal(5,2)", "999.999", "precision"), ("decimal(5,2)", "1,5", "type"),
    ("timestamp_ntz", "2020-02-29 23:59:59.120000", TIME), ("timestamp_ntz", "2020-02-29 23:59:59.1200000", TIME),
    ("timestamp_ntz", "2020-02-29 23:59:59.1234567", "precision"), ("timestamp_ntz", "2019-02-29 23:59:59", "type"),
    ("timestamp_ntz", "2020-13-01 00:00:00", "type"), ("timestamp_ntz", "2020-02", "type"), ("timestamp_ntz", "2020-02-29 24:00:00", "type"),
])
def test_text_is_parsed_exactly_or_rejected(spark, declared, text, expected):
    row = parse_text(spark.createDataFrame([(text,)], "value string"), {"value": Declared(declared, required=True)}).first()
    assert row.original.value == text
    assert (row.value, row.valid, row.reasons) == ((None, False, [expected]) if isinstance(expected, str) else (expected, True, []))


def test_rejected_lines_keep_their_text(spark):
    lines = [(1, "3", "1.50", "2020-01-01 00:00:00", 1), (1, "3", "1.50", "2020-01-01 00:00:00", 1), (2, "x", "1.555", None, 1), (3, "4", None, "2020-01-01 00:00:00", None)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    got = conform_text_lines(spark.createDataFrame(lines, "order_line_id long, quantity string, unit_price string, last_edited_when string, process_batch_key long"), path)
    assert sorted((r.order_line_id, r.valid, r.reasons) for r in got.collect()) == [
        (1, True, []), (1, True, []), (2, False, ["precision", "required", "type"]), (3, True, [])]
    rejected = spark.read.parquet(path).where("NOT valid").collect()
    assert [tuple(r.original) for r in rejected] == [("x", "1.555", None)]
