"""Readers: topic dumps, relational tables, text files and schema tables."""
