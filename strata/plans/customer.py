"""Customer jobs: snapshot diff, version history, settlement, content views and load counts.

Every job takes a session and the folder of staged Parquet tables. A full backfill replays all
customer snapshots in one set-based pass (:func:`customer_events`), which writes exactly the
versions that loading the snapshots one by one would; the nightly run loads one snapshot at a
time with :func:`load_snapshot`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import id_range, qualify, same_values
from strata.operators.audit import load_counts
from strata.operators.mapping import map_customer
from strata.operators.versioning import (
    Entity,
    attach_load_times,
    collapse_copies,
    current_rows,
    current_view,
    latest_rows,
    load_versioned,
    number_versions,
    replay_snapshots,
    settle,
    settle_incremental,
    settle_ranges,
)
from strata.session import new_table_path, new_workspace
from strata.sources.runlog import RunLog
from strata.sources.sinks import append_batch, full_refresh
from strata.sources.tables import read_table, table_exists

CUSTOMER = Entity(
    name="customer",
    grain=("customer_uid",),
    tracked=("customer_legal_name", "parent_organization_name", "customer_nbr", "risk_score_val"),
)
HISTORY_COLUMNS = list(CUSTOMER.history_columns)
SETTLEMENT_COLUMNS = [
    "version_key", "customer_uid", "next_version_key", "entity_key", "version_index",
    "version_latest_ind", "version_current_ind", "end_version_dtmx", "end_version_batch_key",
    "end_source_rev_dtmx",
]
VIEW_COLUMNS = [
    "entity_key", "version_key", "version_index", "version_current_ind", "customer_uid",
    "customer_legal_name", "parent_organization_name", "customer_nbr", "risk_score_val",
    "source_uid", "source_rev_dtm", "source_rev_actor", "source_delete_ind", "version_dtm",
    "version_batch_key",
]


def customer_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (snapshot batch, customer): the mapped customer, or ``_conflict`` when the
    snapshot lists the customer with differing copies (identical copies count once). Rows with
    a NULL id or batch are rejected before loading."""
    snaps = read_table(spark, tables_dir, "customer_snapshots").filter(
        F.col("customer_id").isNotNull() & F.col("process_batch_key").isNotNull()
    )
    people = read_table(spark, tables_dir, "people")
    # Shuffle once on the uid: the copies check and the replay's windows both reuse it.
    clustered = snaps.withColumn("_uid", customer_uid("customer_id")).repartition("_uid")
    collapsed = collapse_copies(clustered, ["_uid", "process_batch_key", "customer_id"])
    mapped = map_customer(collapsed, people)
    # The clustering column itself is the uid, so the replay's windows need no new shuffle.
    return mapped.select("process_batch_key", F.col("_uid").alias("customer_uid"), "_conflict", *CUSTOMER.payload)


def customer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot load's outcome per customer, replayed in batch order."""
    return replay_snapshots(customer_states(spark, tables_dir), CUSTOMER)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only customer version history after loading every snapshot in batch order."""
    # Stored, so that numbering the versions doesn't replay the snapshots again.
    events = full_refresh(customer_events(spark, tables_dir).where("action IS NOT NULL"), new_table_path(spark, "customer_events"))
    return written_versions(events, read_table(spark, tables_dir, "process_runs"))


def written_versions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """The version rows that the loads of ``events`` wrote."""
    return attach_load_times(number_versions(events, CUSTOMER), runs).select(*HISTORY_COLUMNS)


def load_customer_history(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Load all customer snapshots into version history, one partition per batch, settle it,
    and record each load's run with its counts. The replay is stored once and gives both. History is
    written last, so a failed load leaves none; its runs are recorded as failed and its error is logged."""
    root = workspace or new_workspace(spark, "customer")
    states = customer_states(spark, tables_dir)
    batches = read_table(spark, tables_dir, "customer_snapshots").where("customer_id is not null and process_batch_key is not null")
    with RunLog(spark, f"{root}/audit").recorded_loads("load.customer", batches) as result:
        events = full_refresh(replay_snapshots(states, CUSTOMER), new_table_path(spark, "customer_events"))
        versions = written_versions(events, read_table(spark, tables_dir, "process_runs"))
        result["counts"] = count_loads(states, events).withColumnsRenamed({
            "source_ct": "source_record_ct", "inserted_ct": "inserted_record_ct", "updated_ct": "updated_record_ct", "deleted_ct": "deleted_record_ct",
            "unprocessed_ct": "unprocessed_record_ct", "rejected_ct": "exception_record_ct"})
        settle_ranges(versions, f"{root}/settlement", CUSTOMER.grain, id_range("customer_uid"))
        return append_batch(versions, f"{root}/history", "version_batch_key")


def settled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history with its settlement columns."""
    return settle(customer_history(spark, tables_dir), CUSTOMER.grain)


def settle_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle customer history and store the settlement table, replacing any earlier one."""
    settled = settled_customers(spark, tables_dir).select(*SETTLEMENT_COLUMNS)
    return full_refresh(settled, new_table_path(spark, "customer_settlement"))


def latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each customer with durable key, index and flags (no full settlement)."""
    return latest_rows(customer_history(spark, tables_dir), CUSTOMER.grain)


def customer_latest_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each customer, tombstones included."""
    return latest_customers(spark, tables_dir).select(*VIEW_COLUMNS)


def customer_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each customer that is not a tombstone."""
    return current_view(latest_customers(spark, tables_dir)).select(*VIEW_COLUMNS)


def diff_customer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each customer between consecutive snapshots.

    One window pass per customer over its snapshots, with the list of snapshot batches
    broadcast: a row compares with the customer's previous row when that row is in the
    previous snapshot (else the customer is new), and a row whose customer is missing from the
    next snapshot also yields that snapshot's delete. The states are already clustered on the
    uid, so this needs no join and no further shuffle.
    """
    states = customer_states(spark, tables_dir)
    batches = sorted(int(r[0]) for r in states.select("process_batch_key").distinct().collect())
    prev_next = spark.createDataFrame(
        [(b, p, n) for b, p, n in zip(batches, [None] + batches[:-1], batches[1:] + [None])],
        "process_batch_key long, _prev_batch long, _next_batch long")
    tracked = list(CUSTOMER.tracked)
    w = Window.partitionBy("customer_uid").orderBy("process_batch_key")
    s = states.join(F.broadcast(prev_next), "process_batch_key").select(
        "customer_uid", "process_batch_key", "_prev_batch", "_next_batch", "_conflict", *tracked,
        F.lag("process_batch_key").over(w).alias("_seen_prev"),
        F.lag("_conflict").over(w).alias("_conflict_prev"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
        F.lead("process_batch_key").over(w).alias("_seen_next"),
    )
    had_prev = F.col("_seen_prev").isNotNull() & (F.col("_seen_prev") == F.col("_prev_batch"))
    changed = ~same_values([F.col(f"_prev_{c}") for c in tracked], [F.col(c) for c in tracked])
    here = (
        F.when(F.col("_conflict") | (had_prev & F.col("_conflict_prev")), "reject")
        .when(~had_prev, "insert")
        .when(changed, "update")
        .otherwise("ignore")
    )
    missing_next = F.col("_next_batch").isNotNull() & (
        F.col("_seen_next").isNull() | (F.col("_seen_next") != F.col("_next_batch")))
    gone = F.when(F.col("_conflict"), "reject").otherwise("delete")
    events = F.array(
        F.when(F.col("_prev_batch").isNotNull(), F.struct(F.col("process_batch_key").alias("b"), here.alias("a"))),
        F.when(missing_next, F.struct(F.col("_next_batch").alias("b"), gone.alias("a"))),
    )
    return (
        s.select("customer_uid", F.explode(events).alias("e"))
        .filter(F.col("e").isNotNull())
        .select(F.col("e.b").alias("process_batch_key"), "customer_uid", F.col("e.a").alias("action"))
    )


def customer_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot load: source, inserted, updated, deleted, unprocessed and rejected counts.

    Source counts the customers the load compared; unprocessed those that wrote nothing;
    rejected those skipped for differing copies, so source = inserted + updated + unprocessed.
    """
    states = customer_states(spark, tables_dir)
    return count_loads(states, replay_snapshots(states, CUSTOMER))


def count_loads(states: DataFrame, events: DataFrame) -> DataFrame:
    """The counts of each load from the states it compared and what came of them."""
    per_event = events.groupBy(F.col("version_batch_key").alias("process_batch_key")).agg(
        F.count_if(F.col("kind") == "value").alias("source_ct"),
        F.count_if(F.col("action") == "insert").alias("inserted_ct"),
        F.count_if(F.col("action") == "update").alias("updated_ct"),
        F.count_if(F.col("action") == "delete").alias("deleted_ct"),
        F.count_if((F.col("kind") == "value") & F.col("action").isNull()).alias("unprocessed_ct"),
    )
    rejected = states.groupBy("process_batch_key").agg(F.count_if(F.col("_conflict")).alias("rejected_ct"))
    return (
        rejected.join(per_event, "process_batch_key", "left")
        .select(
            "process_batch_key",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["source_ct", "inserted_ct", "updated_ct", "deleted_ct", "unprocessed_ct"]],
            F.col("rejected_ct").cast("bigint"),
        )
    )


def load_snapshot(history: DataFrame, settled: DataFrame, states: DataFrame, entity: Entity, batch_key, loaded_at, start_key: int):
    """One incremental snapshot load against settled history (see
    :func:`strata.operators.versioning.load_versioned`)."""
    return load_versioned(history, settled, states, entity, batch_key, loaded_at, start_key)


def load_new_snapshots(spark: SparkSession, tables_dir: str, history_path: str) -> DataFrame:
    """Bring stored customer history up to date and return the versions this call added.

    With no stored history the snapshots are backfilled in one replay. Otherwise each newer
    snapshot is loaded in batch order against the current rows, taken from history by a
    grouped max per customer (one diff per snapshot, keys continuing after the stored ones),
    which writes exactly what the backfill would.
    """
    last = None
    if table_exists(spark, history_path):
        last = spark.read.parquet(history_path).agg(F.max("version_batch_key")).first()[0]
    if last is None:
        # Stored, so that numbering the versions doesn't replay the snapshots again.
        events = full_refresh(customer_events(spark, tables_dir).where("action IS NOT NULL"), new_table_path(spark, "customer_events"))
        append_batch(written_versions(events, read_table(spark, tables_dir, "process_runs")), history_path, "version_batch_key")
        return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)
    load_snapshots_after(spark, tables_dir, history_path, last)
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS).filter(F.col("version_batch_key") > F.lit(last))


def load_snapshots_after(spark: SparkSession, tables_dir: str, history_path: str, last: int, used_key: int = 999) -> None:
    """Load the snapshots of batches after ``last`` into stored history, one by one. New versions are
    numbered on from the greatest stored key, or from ``used_key`` if that is greater."""
    states = customer_states(spark, tables_dir)
    runs = read_table(spark, tables_dir, "process_runs")
    batches = sorted(int(r[0]) for r in states.select("process_batch_key").distinct().collect() if r[0] > last)
    for batch in batches:
        history = spark.read.parquet(history_path).select(*HISTORY_COLUMNS)
        start = max(history.agg(F.max("version_key")).first()[0] or 0, used_key) + 1
        loaded_at = runs.filter(F.col("process_batch_key") == batch).agg(F.max("initiate_dtm")).first()[0]
        versions, _ = load_versioned(history, current_rows(history, CUSTOMER.grain),
                                     states.filter(F.col("process_batch_key") == batch), CUSTOMER, batch, loaded_at,
                                     start)
        append_batch(versions.select(*HISTORY_COLUMNS), history_path, "version_batch_key")


def resettle_customer_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all snapshots but the newest, then load the newest incrementally and re-settle
    only the customers it touched. The result equals a full settlement of the final history."""
    states = customer_states(spark, tables_dir)
    batches = sorted(int(r[0]) for r in states.select("process_batch_key").distinct().collect())
    last = batches[-1]
    earlier_events = replay_snapshots(states.filter(F.col("process_batch_key") < last), CUSTOMER)
    runs = read_table(spark, tables_dir, "process_runs")
    history = attach_load_times(number_versions(earlier_events, CUSTOMER), runs).select(*HISTORY_COLUMNS)
    path = new_table_path(spark, "customer_history")
    history = append_batch(history, path, "version_batch_key")
    settled = full_refresh(settle(history, CUSTOMER.grain), new_table_path(spark, "customer_settlement"))
    start_key = (history.agg(F.max("version_key")).first()[0] or 999) + 1
    loaded_at = runs.filter(F.col("process_batch_key") == last).agg(F.max("initiate_dtm")).first()[0]
    log = RunLog(spark, f"{path}-audit")
    run = log.register(last, "load.customer", "Primary", loaded_at)
    new_versions, diff = load_snapshot(
        history, settled, states.filter(F.col("process_batch_key") == last), CUSTOMER, last, loaded_at, start_key
    )
    counts = load_counts(diff).first().asDict()
    history = append_batch(new_versions.select(*HISTORY_COLUMNS), path, "version_batch_key")
    log.conclude(run, True, **counts)
    resettled = settle_incremental(history, settled, CUSTOMER.grain, last).select(*SETTLEMENT_COLUMNS)
    return full_refresh(resettled, new_table_path(spark, "customer_settlement"))


def customers_as_of_batch(spark: SparkSession, tables_dir: str, nth_batch: int = 4) -> DataFrame:
    """Customers as they stood after the ``nth_batch``-th snapshot load, read from history."""
    from strata.operators.temporal import snapshot_as_of

    settled = settled_customers(spark, tables_dir)
    batches = sorted(
        int(r[0]) for r in read_table(spark, tables_dir, "customer_snapshots").select("process_batch_key").distinct().dropna().collect()
    )
    as_of = batches[nth_batch - 1]
    return snapshot_as_of(settled, as_of, axis="batch").select(
        "customer_uid", "entity_key", "version_key", *CUSTOMER.tracked
    )


def customer_uid(col) -> F.Column:
    """A staged customer id as the warehouse's qualified customer uid."""
    return qualify(col, "WWI")
