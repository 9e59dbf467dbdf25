"""Master sync, data quality checks and reports for personnel snapshots."""
