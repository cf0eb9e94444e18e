"""Reading history as of a point in time, joining facts to the version valid at their time,
currency conversion at the rate in force, and master-key resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Begin column, exclusive-or-inclusive end column, and whether the end is inclusive, per axis.
AXES = {
    "load": ("version_dtm", "end_version_dtmx", False),
    "batch": ("version_batch_key", "end_version_batch_key", True),
    "source": ("source_rev_dtm", "end_source_rev_dtmx", False),
}

#: Over how many join keys an as-of join spreads the facts of one key.
SHARES_PER_KEY = 8


def valid_at(at, axis: str = "load") -> F.Column:
    """Predicate: the settled version was valid at ``at`` (a literal or a Column) on ``axis``."""
    begin, end, inclusive = AXES[axis]
    at_col = at if isinstance(at, F.Column) else F.lit(at)
    after_begin = F.col(begin) <= at_col
    before_end = F.col(end).isNull() | ((at_col <= F.col(end)) if inclusive else (at_col < F.col(end)))
    return after_begin & before_end


def snapshot_as_of(settled: DataFrame, at, axis: str = "load") -> DataFrame:
    """The table as it stood at ``at``: versions valid then, tombstones dropped.

    A pure range filter on settled history, so it runs in the scan's stage with no shuffle.
    """
    return settled.filter(valid_at(at, axis) & ~F.col("source_delete_ind"))


def join_as_of(facts: DataFrame, settled: DataFrame, fact_key: str, grain: str, ts_col: str, axis: str = "load",
               prefix: str = "v_") -> DataFrame:
    """Left-join each fact to the version of its key that was valid at the fact's time.

    The join key is (key, share): the facts of a key are dealt to :data:`SHARES_PER_KEY` shares
    and each version is listed once per share, with the exact range as residual. A key with
    very many facts is thus spread over several tasks, and a version costs the same however
    long it was valid. The settled columns come back prefixed with ``prefix``.
    """
    begin, end, inclusive = AXES[axis]
    versions = settled.select(*[F.col(c).alias(prefix + c) for c in settled.columns]).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES_PER_KEY - 1))))
    dealt = facts.withColumn("_share", F.pmod(F.hash(*facts.columns), F.lit(SHARES_PER_KEY)))
    t, vb, ve = F.col(ts_col), F.col(prefix + begin), F.col(prefix + end)
    in_range = (vb <= t) & (ve.isNull() | ((t <= ve) if inclusive else (t < ve)))
    cond = (dealt[fact_key] == versions[prefix + grain]) & (dealt["_share"] == versions["_share"]) & in_range
    return dealt.join(versions, cond, "left").drop("_share")


def daily_rates(rates: DataFrame, horizon) -> DataFrame:
    """One row per day a closed rate range covers: (pair, rate_date, rate). An open range is
    covered up to ``horizon``. Exploding ranges to days turns the range join into an
    equi-join; its size is bounded by the days of the calendar span, not by the facts."""
    end = F.coalesce(F.col("end_date"), F.greatest(F.lit(horizon).cast("date"), F.col("begin_date")))
    return rates.select(
        "base_currency_code", "target_currency_code", "exchange_rate", "begin_date",
        F.explode(F.sequence(F.col("begin_date"), end)).alias("rate_date"),
    )


def convert_currency(facts: DataFrame, rates: DataFrame, date_col: str, base: str, target: str, horizon,
                     rate_col: str = "rate") -> DataFrame:
    """Left-join each fact to the ``base -> target`` rate in force on its date.

    ``rates`` must already be effective-dated (closed ranges). Where two rows share a begin,
    the one with the greatest rate is taken so every fact gets at most one rate.
    """
    pair = rates.filter((F.col("base_currency_code") == base) & (F.col("target_currency_code") == target))
    days = (
        daily_rates(pair, horizon)
        .groupBy("rate_date")
        .agg(F.max_by("exchange_rate", F.struct("begin_date", "exchange_rate")).alias(rate_col))
    )
    return facts.join(days, facts[date_col] == days["rate_date"], "left").drop("rate_date")


def resolve_master(df: DataFrame, xref: DataFrame, uid_col: str, master_col: str, out_col: str) -> DataFrame:
    """Replace a uid by its master uid where the cross-reference has one (one level only).

    ``xref`` holds ``uid_col`` and ``master_col`` with at most one row per uid.
    """
    x = xref.select(F.col(uid_col).alias("_xref_uid"), F.col(master_col).alias("_xref_master"))
    return (
        df.join(x, df[uid_col] == x["_xref_uid"], "left")
        .withColumn(out_col, F.coalesce(F.col("_xref_master"), F.col(uid_col)))
        .drop("_xref_uid", "_xref_master")
    )
