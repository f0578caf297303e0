"""Column expressions: word splitting, vote parsing, transaction typing and UTC time helpers."""
