"""Readers and writers for tables, CSV exports and feed responses."""
