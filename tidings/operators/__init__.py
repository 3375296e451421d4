"""Core analytics: DataFrame transformations and table maintenance."""
