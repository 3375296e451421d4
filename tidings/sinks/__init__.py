"""Output sinks: Parquet tables, relational database tables and JSON Lines directories."""
