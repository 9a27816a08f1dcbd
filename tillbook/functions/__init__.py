"""Column expressions for strings, timestamps, ledger measures and report formatting."""
