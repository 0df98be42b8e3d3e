"""DataFrame operators: selection, analysis, ledger checks and reports."""
