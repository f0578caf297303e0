"""Operators beyond the built-ins: running aggregates, folds, de-duplication and joins of keyed, ordered records."""
