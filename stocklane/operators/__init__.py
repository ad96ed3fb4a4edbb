"""Relational operators: deduplication, staging, star schema, reports, checks, forecast, incremental storage."""
