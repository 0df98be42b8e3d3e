"""Table readers and the ledger's sinks."""
