"""Readers and writers for archives, tables, range lists and reports."""
