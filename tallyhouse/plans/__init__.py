"""Warehouse batch jobs and reports, with one package per subject area."""
