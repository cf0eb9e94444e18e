"""Data-quality jobs over the staged tables and the warehouse history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans.staging import staged_order_columns
from strata.sources.sinks import append_batch, full_refresh
from strata.session import new_table_path
from strata.sources.tables import read_table

#: Declared relationships between staged tables: name, child table and columns, parent table
#: and columns, and whether the parent side is also checked against the child.
STAGED_RELATIONSHIPS = [
    ("order_customer", "order_log", ["customer_id"], "customer_snapshots", ["customer_id"], False),
    ("line_order", "order_line_log", ["order_id"], "order_log", ["order_id"], True),
    ("customer_editor", "customer_snapshots", ["last_edited_by"], "people", ["person_id"], False),
    ("order_salesperson", "order_log", ["salesperson_person_id"], "people", ["person_id"], False),
    ("customer_bill_to", "customer_snapshots", ["bill_to_customer_id"], "customer_snapshots", ["customer_id"], False),
]
STAGED_TABLES = ("customer_snapshots", "people", "order_log", "order_line_log", "process_runs", "run_errors",
                 "dq_rules", "dq_results", "exchange_rates", "fiscal_periods", "holidays", "company_regions")


def history_overlaps(settled: DataFrame, grain: str) -> DataFrame:
    """Ordered pairs of versions of one grain whose load-time ranges overlap."""
    pairs = quality.version_overlaps(settled, "version_key", [grain], "version_dtm", "end_version_dtmx")
    return pairs.select(F.col(f"a_{grain}").alias(grain), F.col("a_version_key"), F.col("b_version_key"))


def history_gaps_after(settled: DataFrame, grain: str) -> DataFrame:
    """Closed versions whose end is no other version's begin."""
    return quality.version_gaps_after(settled, "version_key", [grain], "version_dtm", "end_version_dtmx").select(grain, "version_key")


def history_gaps_before(settled: DataFrame, grain: str) -> DataFrame:
    """Closed, non-first versions whose begin is no other version's end."""
    return quality.version_gaps_before(settled, "version_key", [grain], "version_dtm", "end_version_dtmx").select(grain, "version_key")


def history_duplicate_current(settled: DataFrame, grain: str) -> DataFrame:
    """Grains with more than one current version."""
    return quality.duplicate_flagged(settled, [grain], "version_current_ind", "current_ct")


def history_duplicate_latest(settled: DataFrame, grain: str) -> DataFrame:
    """Grains with more than one latest version."""
    return quality.duplicate_flagged(settled, [grain], "version_latest_ind", "latest_ct")


def duplicate_snapshot_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers listed more than once within one staged snapshot."""
    snaps = read_table(spark, tables_dir, "customer_snapshots")
    return quality.duplicate_grain(snaps, ["process_batch_key", "customer_id"])


def orders_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest orders whose customer is absent from the newest customer snapshot."""
    snaps = read_table(spark, tables_dir, "customer_snapshots")
    newest = snaps.agg(F.max("process_batch_key")).first()[0]
    customers = snaps.filter(F.col("process_batch_key") == F.lit(newest))
    orders = staged_order_columns(spark, tables_dir, "customer_id")
    return quality.missing_references(orders, ["customer_id"], customers, ["customer_id"]).select("order_id", "customer_id")


def reconcile_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-reference counts for the declared staged relationships."""
    names = {t for r in STAGED_RELATIONSHIPS for t in (r[1], r[3])}
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    return quality.reconcile_references(tables, STAGED_RELATIONSHIPS)


def register_tables(spark: SparkSession, tables_dir: str, names=STAGED_TABLES) -> None:
    """Expose staged tables to free-SQL rules as temporary views under their names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


#: Grain of each staged table, for duplicate-grain rules.
STAGED_GRAINS = {
    "customer_snapshots": ["process_batch_key", "customer_id"],
    "order_log": ["order_id"],
    "order_line_log": ["order_line_id"],
    "people": ["person_id"],
}


def builtin_checks(spark: SparkSession, tables_dir: str, histories=None) -> dict:
    """Built-in rule types as functions of the rule's scope returning the check's value.

    History scopes (``customer``, ``sales_order``) come from ``histories`` (settled tables) or are settled
    when a rule first needs them; either way they are stored once and read by every rule. Checks that return rows
    count them; monitoring checks return the greatest value of any process, none without runs.
    """
    from strata.plans import customer, monitoring, sales_order

    loaders = {"customer": customer.settled_customers, "sales_order": sales_order.settled_orders}
    stored: dict[str, DataFrame] = {}

    def history(scope: str) -> DataFrame:
        if scope not in stored:
            settled = histories[scope] if histories and scope in histories else loaders[scope](spark, tables_dir)
            columns = [f"{scope}_uid", "version_key", "version_dtm", "end_version_dtmx", "version_latest_ind", "version_current_ind"]
            if scope == "sales_order":
                columns.append("customer_uid")
            stored[scope] = full_refresh(settled.select(*columns), new_table_path(spark, f"checked_{scope}"))
        return stored[scope]

    def on_history(check):
        return lambda scope: check(history(scope), f"{scope}_uid").count()

    def duplicates(scope: str) -> int:
        return read_table(spark, tables_dir, scope).groupBy(*STAGED_GRAINS[scope]).count().where("count > 1").count()

    def missing(scope: str) -> int:
        child, parent = scope.split(">")
        if (child, parent) == ("sales_order", "customer"):
            orders, customers = (history(side).where("version_latest_ind") for side in (child, parent))
            return quality.missing_references(orders, ["customer_uid"], customers, ["customer_uid"]).count()
        for _, left, left_cols, right, right_cols, _ in STAGED_RELATIONSHIPS:
            if (left, right) == (child, parent):
                return quality.missing_references(read_table(spark, tables_dir, left), left_cols, read_table(spark, tables_dir, right), right_cols).count()
        raise ValueError(f"unknown relationship {scope}")

    def of(table: str, measure):
        """A check of one table only; any other scope is an error."""
        def check(scope: str):
            if scope != table:
                raise ValueError(f"this check reads {table}, not {scope}")
            return measure()
        return check

    greatest = lambda job, column: lambda: job(spark, tables_dir).agg(F.floor(F.max(column))).first()[0]
    return {
        "version_overlap": on_history(history_overlaps),
        "version_gap_after": on_history(history_gaps_after),
        "version_gap_before": on_history(history_gaps_before),
        "duplicate_current": on_history(history_duplicate_current),
        "duplicate_latest": on_history(history_duplicate_latest),
        "duplicate_grain": duplicates,
        "missing_reference": missing,
        "recent_errors": of("run_errors", lambda: monitoring.recent_errors(spark, tables_dir).count()),
        "silent_process": of("process_runs", lambda: monitoring.silent_processes(spark, tables_dir).count()),
        "rejected_rows": of("process_runs", greatest(monitoring.rejected_rows, "rejected_ct")),
        "excessive_change": of("process_runs", greatest(monitoring.excessive_change, "excess")),
        "execution_count": of("process_runs", greatest(monitoring.execution_count, "run_ct")),
    }


def run_builtin_checks(spark: SparkSession, tables_dir: str, batch_key: int = 5000, histories=None, path: str | None = None) -> DataFrame:
    """Evaluate every active built-in rule, whatever its tags, and append the results to the quality result
    table at ``path``; a rule that fails is recorded with its message and the others still run."""
    rules = read_table(spark, tables_dir, "dq_rules").where("active_ind AND type <> 'sql'").orderBy("rule_key")
    selected = [tuple(row) for row in rules.select("rule_key", "type", "scope", "query").collect()]
    results = quality.run_rules(spark, selected, batch_key, builtin_checks(spark, tables_dir, histories))
    stored = append_batch(results, path or new_table_path(spark, "dq_results"), "batch_key").where(F.col("batch_key") == batch_key)
    return stored.select("rule_key", "batch_key", "execution_result", "return_value", "error_message")


def run_quality_checks(spark: SparkSession, tables_dir: str, tag: str = "custom", batch_key: int = 5000,
                       histories=None) -> DataFrame:
    """Evaluate the active rules carrying ``tag`` (free SQL over the staged tables, or a
    built-in check by type and scope) and append one result per rule to the quality result
    table; a failing rule is recorded and the others still run."""
    rules = quality.select_rules(read_table(spark, tables_dir, "dq_rules"), tag)
    register_tables(spark, tables_dir)
    selected = [tuple(r) for r in rules.select("rule_key", "type", "scope", "query").orderBy("rule_key").collect()]
    results = quality.run_rules(spark, selected, batch_key, builtin_checks(spark, tables_dir, histories=histories))
    stored = append_batch(results, new_table_path(spark, "dq_results"), "batch_key")
    return stored.select("rule_key", "batch_key", "execution_result", "return_value", "error_message")


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored quality result scored against its rule's target and threshold."""
    return quality.scorecard(read_table(spark, tables_dir, "dq_rules"), read_table(spark, tables_dir, "dq_results"))


def rate_range_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of distinct exchange-rate rows of one currency pair whose stated date
    ranges overlap (an open end read as 2999-12-31)."""
    rates = read_table(spark, tables_dir, "exchange_rates").distinct()
    keyed = rates.withColumn("_row", F.struct(*rates.columns))
    pairs = quality.version_overlaps(
        keyed, "_row", ["base_currency_code", "target_currency_code"], "begin_date", "end_date",
        open_end=quality.OPEN_END.date(),
    )
    return pairs.select(
        F.col("a_base_currency_code").alias("base_currency_code"),
        F.col("a_target_currency_code").alias("target_currency_code"),
        F.col("a_begin_date").alias("a_begin_date"),
        F.col("a__row.exchange_rate").alias("a_exchange_rate"),
        F.col("b_begin_date").alias("b_begin_date"),
        F.col("b__row.exchange_rate").alias("b_exchange_rate"),
    )
