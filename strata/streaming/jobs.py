"""Continuous loads: the staged order-line view, process state and sales-order history kept
up to date from tables read as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import id_range, qualify, same_values
from strata.operators.audit import STATE_COLUMNS
from strata.operators.mapping import map_order
from strata.operators.sequence import assign_sequential_keys
from strata.operators.versioning import VERSION_COLS, in_ranges_of, settle_ranges
from strata.plans.sales_order import HISTORY_SCHEMA, SALES_ORDER
from strata.session import new_workspace
from strata.sources.sinks import append_batch, full_refresh
from strata.sources.tables import read_table, table_exists
from strata.streaming.tables import newest_per_key, read_epochs, stream_table, write_epoch


def _run(query_builder, checkpoint: str):
    """Run a stream over everything available now, then stop (restartable from checkpoint)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def newest_rows(rows: DataFrame, keys, order_cols) -> DataFrame:
    """Per key the row greatest in ``order_cols``, then in the remaining columns."""
    rest = [c for c in rows.columns if c not in keys and c not in order_cols]
    best = F.max(F.struct(*order_cols, *rest)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest])


def stream_staged_order_lines(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Fold the order-line log, read as a stream, into the staged view: per line the row with
    the greatest edit time, then batch. Returns the view once all available rows are read."""
    root = workspace or new_workspace(spark, "staged_order_lines")
    lines = stream_table(spark, tables_dir, "order_line_log")
    columns = lines.columns

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        newest = newest_rows(batch, ["order_line_id"], ["last_edited_when", "process_batch_key"])
        write_epoch(newest.select(*columns), f"{root}/view", epoch_id)

    _run(lines.writeStream.foreachBatch(upsert), f"{root}/checkpoint")
    stored = read_epochs(spark, f"{root}/view", lines.schema)
    return newest_per_key(stored, ["order_line_id"], [F.col("last_edited_when").desc(), F.col("process_batch_key").desc()])


def stream_process_state(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Keep each process channel's latest successful run from the run log read as a stream."""
    root = workspace or new_workspace(spark, "process_state")
    runs = stream_table(spark, tables_dir, "process_runs").filter(F.col("completed_ind") == 1)
    picked = runs.select(
        "process_uid", "channel_uid", "conclude_dtm", "process_batch_key", "end_sequence_val", "end_sequence_dtm",
        "initiate_dtm",
    )
    state_cols = [
        "process_uid", "channel_uid",
        F.col("process_batch_key").alias("completed_process_batch_key"),
        F.col("end_sequence_val").alias("completed_sequence_val"),
        F.col("end_sequence_dtm").alias("completed_sequence_dtm"),
        "initiate_dtm", "conclude_dtm",
    ]

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        newest = newest_rows(batch, ["process_uid", "channel_uid"], ["conclude_dtm", "process_batch_key"])
        write_epoch(newest.select(*state_cols), f"{root}/state", epoch_id)

    _run(picked.writeStream.foreachBatch(upsert), f"{root}/checkpoint")
    schema = spark.read.parquet(f"{tables_dir}/process_runs.parquet").select(*state_cols).schema
    stored = read_epochs(spark, f"{root}/state", schema)
    order = [F.col("conclude_dtm").desc_nulls_last(), F.col("completed_process_batch_key").desc()]
    return newest_per_key(stored, ["process_uid", "channel_uid"], order).select(*STATE_COLUMNS)


def order_edit() -> Column:
    """What an edit of an order carries; edits apply in the order of these fields, those without a batch last."""
    return F.struct(F.col("process_batch_key").isNull().alias("without_batch"), "process_batch_key", "last_edited_when",
                    "customer_id", "order_date", "last_edited_by")


def fold_edits(edits: Column) -> Column:
    """The edits in a sorted array that make a version: the first, and each that is later than the
    current version and changes the customer or the date."""
    def apply(versions: Column, edit: Column) -> Column:
        current = F.get(versions, F.size(versions) - 1)
        changed = ~same_values([current[c] for c in ("customer_id", "order_date")], [edit[c] for c in ("customer_id", "order_date")])
        counts = (F.size(versions) == 0) | ((edit["last_edited_when"] > current["last_edited_when"]) & changed)
        return F.when(counts, F.concat(versions, F.array(edit))).otherwise(versions)

    return F.aggregate(edits, F.filter(edits, lambda _: F.lit(False)), apply)


def live_versions(rows: DataFrame) -> DataFrame:
    """Each order's versions as last written; what earlier micro-batches wrote of it is out of date."""
    last = F.max("written_by").over(Window.partitionBy("sales_order_uid"))
    return rows.withColumn("_last", last).where("written_by = _last").drop("_last")


def stream_sales_order_history(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                               first_batch_key: int = 1) -> DataFrame:
    """Keep sales-order version history from the order log read as a stream.

    The distinct edits of every order are kept in a table beside the history, so an edit that belongs
    before others that came earlier still takes its place: any split into micro-batches ends in the
    same versions. Absence never means delete.

    A micro-batch folds all edits of the orders it touches. Where that gives other versions than those
    stored, it writes the order's versions anew, under its own batch key. Versions up to the first
    difference keep their key, load time and batch; the rest get keys after the greatest one. Then it
    settles the ranges of orders that changed. A micro-batch run again replaces what it wrote.
    """
    root = workspace or new_workspace(spark, "sales_order_stream")
    people = read_table(spark, tables_dir, "people")
    history_path = f"{root}/history"
    columns = list(SALES_ORDER.history_columns)
    schema = f"{HISTORY_SCHEMA}, written_by long"
    place = Window.partitionBy("sales_order_uid").orderBy("place")

    def history() -> DataFrame:
        return spark.read.schema(schema).parquet(history_path) if table_exists(spark, history_path) else spark.createDataFrame([], schema)

    def edited_orders(batch: DataFrame, epoch_id: int) -> DataFrame:
        """The orders of a micro-batch with all their edits so far, sorted."""
        received = batch.select("order_id", order_edit().alias("edit"))
        write_epoch(received.distinct(), f"{root}/edits", epoch_id)
        edits = read_epochs(spark, f"{root}/edits", received.schema).where(F.col("_epoch") <= epoch_id)
        if epoch_id > 0:
            edits = edits.join(edits.where(F.col("_epoch") == epoch_id).select("order_id").distinct(), "order_id", "left_semi")
        return edits.groupBy("order_id").agg(F.sort_array(F.collect_set("edit")).alias("edits"))

    def write_versions(batch: DataFrame, epoch_id: int) -> None:
        batch_key, orders = first_batch_key + int(epoch_id), edited_orders(batch, epoch_id)
        folded = orders.select("order_id", F.posexplode(fold_edits(F.col("edits"))).alias("place", "edit")).select("order_id", "place", "edit.*")
        versions = map_order(folded, people).select(
            *[c for c in columns if c not in ("version_key", *VERSION_COLS)], "place", F.lit(False).alias("source_delete_ind"))
        stored = history().where(F.col("written_by") < batch_key)
        before = live_versions(stored.join(orders.select(qualify("order_id", "WWI").alias("sales_order_uid")), "sales_order_uid", "left_semi"))
        before = before.select("sales_order_uid", (F.row_number().over(Window.partitionBy("sales_order_uid").orderBy("version_key")) - 1).alias("place"),
                               F.struct("version_key", "version_dtm", "version_batch_key", "source_rev_dtm", *SALES_ORDER.tracked).alias("before"))
        compared = ["source_rev_dtm", *SALES_ORDER.tracked]
        same = F.col("before").isNotNull() & F.col("source_delete_ind").isNotNull() & same_values(compared, [f"before.{c}" for c in compared])
        both = versions.join(before, ["sales_order_uid", "place"], "full").withColumn("same", same)
        changed = both.withColumn("kept", F.min("same").over(place)).withColumn("_all", F.min("same").over(place.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).where("NOT _all AND source_delete_ind IS NOT NULL")
        changed = full_refresh(changed.drop("same", "_all"), f"{root}/changed/{batch_key}")
        start = (stored.agg(F.max("version_key")).first()[0] or 999) + 1
        fresh = assign_sequential_keys(changed.where("NOT kept"), ["sales_order_uid", "place"], "version_key", start).withColumns(
            {"version_dtm": F.current_timestamp().cast("timestamp_ntz"), "version_batch_key": F.lit(batch_key).cast("long")})
        kept = changed.where("kept").withColumns({c: F.col(f"before.{c}") for c in ("version_key", "version_dtm", "version_batch_key")})
        rows = fresh.select(*columns).union(kept.select(*columns)).withColumn("written_by", F.lit(batch_key).cast("long"))
        append_batch(rows, history_path, "written_by")
        orders_near = in_ranges_of(history().where(F.col("written_by") <= batch_key), changed, id_range("sales_order_uid"))
        settle_ranges(live_versions(orders_near).select(*columns), f"{root}/settlement", SALES_ORDER.grain, id_range("sales_order_uid"), changed)

    _run(stream_table(spark, tables_dir, "order_log").writeStream.foreachBatch(write_versions), f"{root}/checkpoint")
    return live_versions(history()).select(*columns).drop("version_dtm", "version_batch_key")
