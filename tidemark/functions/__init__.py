"""Column-expression builders shared by the operators (CSV text, checksums, JSON, dates)."""
