"""Jobs read only the columns they need and do costly steps once."""

import re

from strata.operators.versioning import number_versions
from strata.plans import customer, temporal


def test_master_resolution_reads_four_order_columns(spark, data_root):
    plan = temporal.resolve_bill_to_master(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    orders = next(columns for columns in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "order_id" in columns)
    assert {column.split(":")[0] for column in orders.split(",")} == {"order_id", "customer_id", "last_edited_when", "process_batch_key"}


def test_customer_versions_are_numbered_from_stored_events(spark, data_root, monkeypatch):
    numbered = []
    monkeypatch.setattr(customer, "number_versions", lambda events, entity: numbered.append(events) or number_versions(events, entity))
    customer.customer_history(spark, f"{data_root}/sf0.001")
    plan = numbered[0]._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
