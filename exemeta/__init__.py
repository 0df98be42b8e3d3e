"""Spark jobs that turn a collection of Windows executables into a metadata ledger.

Subpackages: ``functions`` (column expressions and the header decoder), ``sources`` (table
readers and ledger sinks), ``operators`` (selection, analysis, reports), ``plans`` (ingest
jobs that write the ledger) and ``streaming`` (jobs driven by the store's change events).
"""
