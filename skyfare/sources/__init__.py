"""Readers: CSV, text, landed answer files and JDBC tables. No schema is inferred."""
