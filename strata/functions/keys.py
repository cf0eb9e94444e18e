"""Column expressions for keys, fingerprints and comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def qualify(col, source, sep: str = "#") -> Column:
    """Natural key as text qualified by its source system, e.g. ``42#WWI`` or ``Acme||ERP``.
    ``source`` is a literal system code or a Column holding it."""
    c = F.col(col) if isinstance(col, str) else col
    s = source if isinstance(source, Column) else F.lit(source)
    return F.concat(c.cast("string"), F.lit(sep), s)


def id_range(uid: str, size: int = 1_000_000, sep: str = "#") -> Column:
    """Which run of ``size`` source ids a qualified uid falls into; -1 where the id is no number."""
    number = F.substring_index(uid, sep, 1).try_cast("long")
    return F.coalesce(F.floor(number / size), F.lit(-1)).cast("long")


def legacy_fingerprint(*cols) -> Column:
    """Change fingerprint compatible with the old per-row hash.

    The values are concatenated with no separator, a NULL written as ``null``; the text is
    encoded as UTF-16LE and hashed with SHA-1, shown as 40 upper-case hex digits. It is
    ambiguous (``("ab", "c")`` equals ``("a", "bc")``), so change detection compares
    columns instead and this is kept for compatibility only.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("null")) for c in cols]
    return F.upper(F.sha1(F.encode(F.concat(*parts), "UTF-16LE")))


def fingerprint(*cols) -> Column:
    """Unambiguous fingerprint: SHA-256 over length-prefixed values, NULL distinct from any text."""
    parts = []
    for c in cols:
        v = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def date_key(col) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def same_values(left_cols, right_cols) -> Column:
    """True when every pair of columns is equal, NULL equal to NULL."""
    pairs = [F.col(a).eqNullSafe(F.col(b)) if isinstance(a, str) else a.eqNullSafe(b) for a, b in zip(left_cols, right_cols)]
    return reduce(lambda x, y: x & y, pairs, F.lit(True))


def any_differs(left_cols, right_cols) -> Column:
    """True when any pair of columns differs, NULL equal to NULL."""
    return ~same_values(left_cols, right_cols)
