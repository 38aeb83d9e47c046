"""Readers and writers for input tables, delimited files, reports and incrementally updated tables."""
