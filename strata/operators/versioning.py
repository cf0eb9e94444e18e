"""Change capture into insert-only version history, and settlement of that history.

History rows are immutable: one per observed change, with a version key that alone orders a
grain's versions. Settlement (durable key, index, latest/current flags and range ends) is
derived from history with one window partitioned by the grain, so it is a pure function of
history and can be recomputed whole or for the touched grains only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import same_values
from strata.operators.sequence import assign_sequential_keys

#: Columns every history row carries after the business columns.
SOURCE_COLS = ("source_uid", "source_rev_dtm", "source_rev_actor")
VERSION_COLS = ("source_delete_ind", "version_dtm", "version_batch_key")
SETTLEMENT_COLS = (
    "next_version_key",
    "entity_key",
    "version_index",
    "version_latest_ind",
    "version_current_ind",
    "end_version_dtmx",
    "end_version_batch_key",
    "end_source_rev_dtmx",
)

#: How many tasks may settle one range of keys.
SHARES_PER_RANGE = 8


@dataclass(frozen=True)
class Entity:
    """A versioned entity: its grain (natural key), the business columns whose change makes a
    new version, and the source columns copied into each version but never compared."""

    name: str
    grain: tuple
    tracked: tuple
    source_cols: tuple = SOURCE_COLS

    @property
    def payload(self) -> tuple:
        return tuple(self.tracked) + tuple(c for c in self.source_cols if c not in self.grain)

    @property
    def history_columns(self) -> tuple:
        return ("version_key",) + tuple(self.grain) + self.payload + VERSION_COLS


def latest_by_key(log: DataFrame, keys, order) -> DataFrame:
    """Newest row per key by the given sort order (Columns, most significant first).

    ``row_number() == 1`` plans as a WindowGroupLimit, which trims each partition before the
    shuffle, so re-delivered rows cost little.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def collapse_copies(df: DataFrame, keys, compare_cols=None) -> DataFrame:
    """One row per key; identical copies count once.

    Returns the key columns, ``_conflict`` (True when the key has differing copies, compared on
    ``compare_cols``, default all columns) and the other columns of the row (NULL on conflict).
    One aggregation with map-side combine: the min and max struct of a key are equal exactly
    when all its copies are.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    compare = [c for c in (compare_cols or others) if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.min(F.struct(*compare, *[c for c in others if c not in compare])).alias("_lo"),
        F.max(F.struct(*compare)).alias("_hi"),
    )
    conflict = ~same_values([F.col(f"_lo.{c}") for c in compare], [F.col(f"_hi.{c}") for c in compare])
    return agg.select(
        *keys,
        conflict.alias("_conflict"),
        *[F.when(~conflict, F.col(f"_lo.{c}")).alias(c) for c in others],
    )


def diff_snapshot(source: DataFrame, target: DataFrame, grain, tracked, detect_deletes: bool = True) -> DataFrame:
    """Compare a snapshot with the target's rows on the grain (NULLs equal).

    ``action``: no target row -> ``insert``; no source row -> ``delete`` (or ``ignore`` when
    ``detect_deletes`` is off, as for a partial feed); any tracked column differs ->
    ``update``; else ``ignore``. The source and target rows are returned as structs ``src``
    and ``tgt``. A full outer sort-merge join on the grain: one shuffle of each side.
    """
    grain = list(grain)
    s = source.select(*[F.col(g).alias(f"_s_{i}") for i, g in enumerate(grain)], F.struct(*source.columns).alias("src"))
    t = target.select(*[F.col(g).alias(f"_t_{i}") for i, g in enumerate(grain)], F.struct(*target.columns).alias("tgt"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_s_{i}").eqNullSafe(F.col(f"_t_{i}")) for i in range(len(grain))])
    joined = s.join(t, cond, "full")
    differs = ~same_values([F.col(f"src.{c}") for c in tracked], [F.col(f"tgt.{c}") for c in tracked])
    action = (
        F.when(F.col("tgt").isNull(), "insert")
        .when(F.col("src").isNull(), "delete" if detect_deletes else "ignore")
        .when(differs, "update")
        .otherwise("ignore")
    )
    keys = [F.coalesce(F.col(f"_s_{i}"), F.col(f"_t_{i}")).alias(g) for i, g in enumerate(grain)]
    return joined.select(*keys, action.alias("action"), "src", "tgt")


def diff_scoped(source: DataFrame, settled: DataFrame, grain, tracked, source_uid: str,
                source_col: str = "source_uid") -> DataFrame:
    """:func:`diff_snapshot` against only the current rows one source system delivered, so a
    feed never deletes another feed's rows."""
    mine = current_view(settled).filter(F.col(source_col) == F.lit(source_uid))
    return diff_snapshot(source, mine.select(*source.columns), grain, tracked)


def load_versioned(history: DataFrame, settled: DataFrame, states: DataFrame, entity: Entity, batch_key, loaded_at,
                   start_key: int, scope_uid: str | None = None):
    """One incremental load of a full snapshot into history.

    ``states`` holds the batch's rows with ``_conflict`` for grains listed with differing
    copies; those are skipped (no version, no tombstone). The snapshot is compared with the
    current rows (of one source system when ``scope_uid`` is given): new or revived grains
    insert, changed ones update, missing live ones get a tombstone copying their last
    version. New versions are keyed from ``start_key`` in grain order. Returns the versions
    and the diff (for load counts).
    """
    grain = list(entity.grain)
    payload = list(entity.payload)
    clean = states.filter(~F.col("_conflict")).select(*grain, *payload)
    skipped = states.filter(F.col("_conflict")).select(*grain)
    target = settled.join(skipped, grain, "left_anti")
    if scope_uid is None:
        diff = diff_snapshot(clean, current_view(target).select(*grain, *payload), grain, entity.tracked)
    else:
        diff = diff_scoped(clean, target.select(*grain, *payload, *VERSION_COLS, *[c for c in SETTLEMENT_COLS]),
                           grain, entity.tracked, scope_uid)
    rows = version_rows(diff, entity, batch_key, loaded_at).drop("action")
    versions = assign_sequential_keys(rows, grain, "version_key", start_key)
    return versions.select(*entity.history_columns), diff


def version_rows(diff: DataFrame, entity: Entity, batch_key, loaded_at) -> DataFrame:
    """History rows for one load: inserts and updates take the source values; a delete is a
    tombstone copying the target's last values, source time and actor included."""
    take_src = F.col("action").isin("insert", "update")
    cols = [F.col(g) for g in entity.grain] + [
        F.when(take_src, F.col(f"src.{c}")).otherwise(F.col(f"tgt.{c}")).alias(c) for c in entity.payload
    ]
    return diff.filter(F.col("action").isin("insert", "update", "delete")).select(
        *cols,
        (F.col("action") == "delete").alias("source_delete_ind"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("version_dtm"),
        F.lit(batch_key).cast("bigint").alias("version_batch_key"),
        "action",
    )


def replay_snapshots(states: DataFrame, entity: Entity, batch_col: str = "process_batch_key", scope=(),
                     loads: DataFrame | None = None) -> DataFrame:
    """Replay a series of full snapshots into version events in one set-based pass.

    ``states`` holds one row per (batch, grain) present in that batch's snapshot, with
    ``_conflict`` (differing copies: the load skips the grain) and the payload columns.
    Loading the snapshots one by one in batch order, each against the latest version, gives:
    a value after nothing or a tombstone -> insert (a revival keeps its durable key); a value
    whose tracked columns differ -> update; a grain missing from the next snapshot while
    live -> a tombstone copying its last version; anything else writes nothing.

    With ``scope`` columns (such as the source system of a multi-feed master), each scope is
    its own series of snapshots: a grain is only missed by the next snapshot of its scope.
    ``loads`` lists the snapshots by scope and batch where one may hold no row of the entity.

    Returns one row per event: grain, ``version_batch_key``, ``kind`` (``value`` or
    ``absent``), ``action`` (NULL when the event writes nothing), the payload and
    ``source_delete_ind``. Every window is partitioned by the grain, so the pass needs a
    single shuffle; only the list of loads (one row per snapshot) is collected.
    """
    spark = states.sparkSession
    grain = list(entity.grain)
    scope = list(scope)
    loads = sorted(tuple(r) for r in (states if loads is None else loads).select(*scope, batch_col).distinct().collect())
    following = []
    for i, load in enumerate(loads):
        nxt = loads[i + 1] if i + 1 < len(loads) and loads[i + 1][:-1] == load[:-1] else None
        following.append((*load, nxt[-1] if nxt else None))
    types = ", ".join(f"{c} {states.schema[c].dataType.simpleString()}" for c in scope)
    next_of = spark.createDataFrame(following, (types + ", " if types else "") + f"{batch_col} long, _next_batch long")
    w_seen = Window.partitionBy(*grain).orderBy(batch_col)
    seen = states.join(F.broadcast(next_of), [*scope, batch_col]).withColumn("_seen_next", F.lead(batch_col).over(w_seen))
    vanishes = F.col("_next_batch").isNotNull() & (
        F.col("_seen_next").isNull() | (F.col("_seen_next") != F.col("_next_batch"))
    )
    payload = list(entity.payload)
    here = F.struct(
        F.col(batch_col).alias("b"),
        F.when(F.col("_conflict"), "conflict").otherwise("value").alias("kind"),
        *[F.col(c) for c in payload],
    )
    gone = F.when(
        vanishes,
        F.struct(
            F.col("_next_batch").alias("b"),
            F.lit("absent").alias("kind"),
            *[F.lit(None).cast(states.schema[c].dataType).alias(c) for c in payload],
        ),
    )
    events = (
        seen.select(*grain, F.explode(F.array(here, gone)).alias("e"))
        .filter(F.col("e").isNotNull() & (F.col("e.kind") != "conflict"))
        .select(*grain, F.col("e.b").alias("version_batch_key"), "e.kind", *[F.col(f"e.{c}").alias(c) for c in payload])
    )
    w = Window.partitionBy(*grain).orderBy("version_batch_key")
    prev_kind = F.lag("kind").over(w)
    differs = ~same_values([F.lag(c).over(w) for c in entity.tracked], [F.col(c) for c in entity.tracked])
    action = (
        F.when((F.col("kind") == "value") & (prev_kind.isNull() | (prev_kind == "absent")), "insert")
        .when((F.col("kind") == "value") & differs, "update")
        .when((F.col("kind") == "absent") & (prev_kind == "value"), "delete")
    )
    events = events.withColumn("action", action)
    written = F.when(F.col("action").isin("insert", "update"), F.struct(*[F.col(c) for c in payload]))
    last_written = F.last(written, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumn("_last", last_written)
    is_delete = F.col("action") == "delete"
    return events.select(
        *grain,
        "version_batch_key",
        "kind",
        "action",
        *[F.when(is_delete, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        is_delete.alias("source_delete_ind"),
    )


def replay_states(states: DataFrame, entity: Entity, batch_col: str = "process_batch_key") -> DataFrame:
    """Replay per-batch source states of grains that never disappear (cumulative logs).

    ``states`` holds one row per (grain, batch) where the grain's state was observed. The
    first state inserts; a later state whose tracked columns differ from the previous one
    updates; the rest write nothing. One window partitioned by the grain.
    """
    grain = list(entity.grain)
    w = Window.partitionBy(*grain).orderBy(batch_col)
    first = F.lag(F.lit(1)).over(w).isNull()
    differs = ~same_values([F.lag(c).over(w) for c in entity.tracked], [F.col(c) for c in entity.tracked])
    action = F.when(first, "insert").when(differs, "update")
    return states.select(
        *grain,
        F.col(batch_col).alias("version_batch_key"),
        action.alias("action"),
        *entity.payload,
        F.lit(False).alias("source_delete_ind"),
    )


def number_versions(events: DataFrame, entity: Entity, start: int = 1000, scope=()) -> DataFrame:
    """Version keys for written events: rising by load (batch, then scope), then by grain in
    binary order."""
    written = events.filter(F.col("action").isNotNull())
    return assign_sequential_keys(written, ["version_batch_key", *scope, *entity.grain], "version_key", start)


def attach_load_times(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version's load time is the start of its batch's run in the run log."""
    starts = runs.select(F.col("process_batch_key").alias("version_batch_key"), F.col("initiate_dtm").alias("version_dtm"))
    return versions.join(starts, "version_batch_key", "left")


def settle(history: DataFrame, grain, key: str = "version_key") -> DataFrame:
    """Add settlement columns to history: per grain, ordered by version key only.

    next_version_key, entity_key (the grain's smallest key, kept through deletes and
    revivals), version_index (1-based), version_latest_ind (no next version; a tombstone can
    be latest), version_current_ind (latest and not deleted), and the range ends taken from
    the next version: end_version_dtmx (exclusive), end_version_batch_key (next batch - 1,
    inclusive) and end_source_rev_dtmx. One shuffle on the grain and one sort.
    """
    w = Window.partitionBy(*grain).orderBy(key)
    nxt = F.lead(F.struct(
        F.col(key).alias("k"),
        F.col("version_dtm").alias("dtm"),
        F.col("version_batch_key").alias("batch"),
        F.col("source_rev_dtm").alias("rev"),
    )).over(w)
    latest = F.col("_next").isNull()
    return (
        history.withColumn("_next", nxt)
        .withColumn("next_version_key", F.col("_next.k"))
        .withColumn("entity_key", F.first(key).over(w))
        .withColumn("version_index", F.row_number().over(w))
        .withColumn("version_latest_ind", latest)
        .withColumn("version_current_ind", latest & ~F.coalesce(F.col("source_delete_ind"), F.lit(False)))
        .withColumn("end_version_dtmx", F.col("_next.dtm"))
        .withColumn("end_version_batch_key", F.col("_next.batch") - 1)
        .withColumn("end_source_rev_dtmx", F.col("_next.rev"))
        .drop("_next")
    )


def drop_orphans(settled: DataFrame, history: DataFrame, key: str = "version_key") -> DataFrame:
    """Settlement rows whose version still exists in history."""
    return settled.join(history.select(key), key, "left_semi")


def settle_incremental(history: DataFrame, settled: DataFrame, grain, from_batch, key: str = "version_key") -> DataFrame:
    """Re-settle only the grains touched since ``from_batch`` and keep the rest.

    Touched: a grain with a version in a batch at or after ``from_batch``, or one whose
    settlement names a version that no longer exists. Touched grains are re-settled whole over
    all their versions; settlement rows of untouched grains are kept as they are; rows of
    vanished versions are dropped. The result equals :func:`settle` over the full history.
    """
    grain = list(grain)
    lost = settled.join(history.select(key), key, "left_anti").select(*grain)
    touched = history.filter(F.col("version_batch_key") >= F.lit(from_batch)).select(*grain).unionByName(lost).distinct()
    resettled = settle(history.join(touched, grain, "left_semi"), grain, key)
    kept = drop_orphans(settled.join(touched, grain, "left_anti"), history, key)
    return kept.unionByName(resettled.select(*settled.columns))


def in_ranges_of(rows: DataFrame, changed: DataFrame, key_range: Column) -> DataFrame:
    """``rows`` that share a range of keys with a row of ``changed``, with their ``key_range``."""
    ranges = changed.select(key_range.alias("key_range")).distinct()
    return rows.withColumn("key_range", key_range).join(ranges, "key_range", "left_semi")


def settle_ranges(history: DataFrame, path: str, grain, key_range: Column, changed: DataFrame | None = None) -> DataFrame:
    """Keep the settlement of ``history`` at ``path`` in ranges of keys; returns it as stored.

    Only ranges that hold a grain of ``changed`` are settled, from all their versions, and written anew;
    files of other ranges stay as they are. Without ``changed`` all ranges are. A range never depends
    on what was stored before, so an interrupted call is mended by the next one. Choose ranges
    so that grains that change together lie together, such as runs of source ids.
    """
    ranges = (history if changed is None else changed).select(key_range.alias("key_range")).distinct()
    versions = history.withColumn("key_range", key_range) if changed is None else in_ranges_of(history, changed, key_range)
    # A row without a version stands for each range, so that one whose versions are all gone is emptied.
    rows = versions.unionByName(ranges, allowMissingColumns=True)
    # A range is dealt to a few tasks, each with whole grains, which both settle and write it: one shuffle serves both.
    dealt = rows.withColumn("_share", F.pmod(F.hash(*grain), F.lit(SHARES_PER_RANGE))).repartition("key_range", "_share")
    settled = settle(dealt, ["key_range", "_share", *grain]).drop("_share")
    (settled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_range").parquet(path))
    return history.sparkSession.read.schema(settled.schema).parquet(path).where(F.col("version_key").isNotNull()).drop("key_range")


def current_rows(history: DataFrame, grain, key: str = "version_key") -> DataFrame:
    """The current version of each live grain straight from history, flagged current.

    A grouped ``max_by`` on the version key with map-side combine: each task reduces its
    versions to one per grain before the shuffle, so finding what a new snapshot compares
    with costs no sort of the whole history (unlike a full settlement).
    """
    latest = history.groupBy(*grain).agg(F.max_by(F.struct(*history.columns), F.col(key)).alias("_v")).select("_v.*")
    return latest.filter(~F.coalesce(F.col("source_delete_ind"), F.lit(False))).withColumns(
        {"version_latest_ind": F.lit(True), "version_current_ind": F.lit(True)})


def latest_rows(history: DataFrame, grain, key: str = "version_key") -> DataFrame:
    """Each grain's latest version with the settlement columns a content view shows (durable
    key, index, latest and current flags), straight from history.

    One grouped aggregation with map-side combine (latest row by ``max_by``, durable key by
    ``min``, index by ``count``), so a view or a mart refresh needs no sort of the history;
    it equals :func:`latest_view` of :func:`settle` on those columns.
    """
    agg = history.groupBy(*grain).agg(
        F.max_by(F.struct(*[c for c in history.columns if c not in grain]), F.col(key)).alias("_v"),
        F.min(key).alias("entity_key"),
        F.count(F.lit(1)).cast("int").alias("version_index"),
    )
    return agg.select(*grain, "_v.*", "entity_key", "version_index").withColumns({
        "version_latest_ind": F.lit(True),
        "version_current_ind": ~F.coalesce(F.col("source_delete_ind"), F.lit(False)),
    })


def latest_view(settled: DataFrame) -> DataFrame:
    """One row per grain: its latest version, tombstones included."""
    return settled.filter(F.col("version_latest_ind"))


def current_view(settled: DataFrame) -> DataFrame:
    """One row per live grain: its latest version when that is not a tombstone."""
    return settled.filter(F.col("version_current_ind"))


def close_ranges(df: DataFrame, keys, begin_col: str, end_col: str = "end_date") -> DataFrame:
    """Effective dating: each row ends the day before the next greater begin of its keys.

    Rows sharing keys and begin get the same end; the last begin stays open (NULL). Ranking
    the distinct begins with ``dense_rank`` and a ``lead`` over them would need two windows;
    one ``min`` over a frame of strictly greater begins does it in one.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(begin_col).cast("date"))).rangeBetween(1, Window.unboundedFollowing)
    return df.withColumn(end_col, F.date_sub(F.min(begin_col).over(w), 1))


def key_order(cols) -> list[Column]:
    """Ascending sort expressions for a list of column names."""
    return [F.col(c).asc() for c in cols]
