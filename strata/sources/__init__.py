"""Reading staged tables and writing warehouse tables (full refresh, batch append, seeding, upsert, conform)."""
