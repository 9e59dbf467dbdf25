"""Maintenance jobs, data quality checks, reports and models for the append-only daily counts table."""
