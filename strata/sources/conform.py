"""Conforming staged rows to their declared rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType


def conform(df: DataFrame, required, max_lengths: dict, grain=None) -> DataFrame:
    """Add ``reasons`` (sorted distinct rule names broken) and ``valid`` (no reasons).

    ``required``: NULL in any listed column; ``length``: text longer than its declared maximum
    in characters; ``duplicate_grain`` (when ``grain`` is given): the grain has more than one
    distinct row. Columns are never trimmed or re-cased.
    """
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in max_lengths.items():
        too_long = too_long | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    flags = [F.when(missing, F.lit("required")), F.when(too_long, F.lit("length"))]
    out = df
    if grain:
        w = Window.partitionBy(*grain)
        out = out.withColumn("_copies", F.count(F.lit(1)).over(w))
        flags.append(F.when(F.col("_copies") > 1, F.lit("duplicate_grain")))
    reasons = F.array_sort(F.array_compact(F.array(*flags)))
    out = out.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)
    if grain:
        out = out.drop("_copies")
    return out.select(*df.columns, "valid", "reasons")


@dataclass(frozen=True)
class Declared:
    """The type a text column is declared to have: ``int``, ``bigint``, ``decimal(p,s)`` or ``timestamp_ntz``."""

    type: str
    required: bool = False


_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?$"


def _parse(text: Column, declared: str) -> tuple[Column, Column, Column]:
    """The typed value, whether the text has the declared type at all, and whether that type holds it exactly."""
    if declared == "timestamp_ntz":
        value = F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))
        exact = F.length(F.rtrim(F.regexp_extract(text, r"\.([0-9]+)$", 1), F.lit("0"))) <= 6
        return value, value.isNotNull(), exact
    number = DataType.fromDDL(declared)
    decimals = F.length(F.rtrim(F.regexp_extract(text, r"\.([0-9]*)$", 1), F.lit("0")))
    # Without the decimals that are zero, nothing is left for the cast to round.
    value = F.regexp_replace(text, r"\.?0*$", "") if not isinstance(number, DecimalType) else text
    value = F.when(text.contains("."), value).otherwise(text).try_cast(number)
    exact = (decimals <= (number.scale if isinstance(number, DecimalType) else 0)) & value.isNotNull()
    return value, text.rlike(_NUMBER), exact


def parse_text(df: DataFrame, declared: dict[str, Declared]) -> DataFrame:
    """Give text columns their declared types and add ``valid``, ``reasons`` and ``original``.

    Reasons, sorted and distinct: ``required`` for a NULL where a value must be; ``type`` for text that is no
    plain number or no time that exists (``yyyy-MM-dd HH:mm:ss`` with decimals); ``precision`` for a value
    that the type can't hold exactly, being too large or having too many decimals. Nothing is rounded: a broken
    value becomes NULL, and ``original`` keeps the row's texts. Spaces around a value don't count.
    """
    typed, reasons = {}, []
    for name, rule in declared.items():
        text = F.trim(F.col(name))
        value, is_type, exact = _parse(text, rule.type)
        typed[name] = F.when(is_type & exact, value)
        broken = F.when(~is_type, "type").when(~exact, "precision")
        reasons.append(F.when(text.isNotNull(), broken).otherwise(F.lit("required" if rule.required else None)))
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))
    checked = df.withColumns({"reasons": found, "original": F.struct(*declared)})
    return checked.withColumns(typed).withColumn("valid", F.size("reasons") == 0).select(*df.columns, "valid", "reasons", "original")
