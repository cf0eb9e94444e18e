"""strata: a PySpark library for loading and checking a historised data warehouse.

Snapshots and change logs are compared into insert-only version history; durable keys,
validity ranges and latest/current flags are derived from that history; star-schema
dimensions, facts and calendars are built on top; load runs and data quality are audited.
Every operation is a DataFrame-to-DataFrame function, so Catalyst plans the whole job.
"""

__all__ = ["session"]
