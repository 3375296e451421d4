"""Skew-resistant joins, ordering operations and intermediate tables."""
