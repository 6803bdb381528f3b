"""Readers and writers for tables, databases, file trees, CSV, and persisted state."""
