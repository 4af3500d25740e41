"""Readers and writers: tables, files, the readings topic and SQL databases."""
