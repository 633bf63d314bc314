"""Readers and writers for typed tables, raw CSV files, versioned outputs and incremental tables."""
