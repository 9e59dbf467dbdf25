"""Polling, validation and loading for JSON feeds of daily counts."""
