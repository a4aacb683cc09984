"""Readers and writers for declared input tables, raw files, reports and versioned tables."""
