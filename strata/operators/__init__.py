"""Table operators: versioning, settlement, mart, calendars, audit, quality and as-of reads."""
