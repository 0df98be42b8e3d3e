"""Ingest jobs that read the collection and write the ledger."""
