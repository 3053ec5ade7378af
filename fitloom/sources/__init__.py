"""Readers and writers for input tables, raw files, job outputs, models and run logs."""
