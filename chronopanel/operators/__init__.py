"""Table-agnostic DataFrame transformations for panel data."""
