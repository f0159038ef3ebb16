"""Incremental versions of ingestion, sessionization and the daily reports."""
