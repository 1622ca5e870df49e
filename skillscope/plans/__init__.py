"""Runnable jobs over a folder of tables: each reads what it needs, applies
the operators and returns (or writes) the result."""
