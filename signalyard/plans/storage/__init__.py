"""Store ingestion and maintenance."""
