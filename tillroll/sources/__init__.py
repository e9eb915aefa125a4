"""Readers and writers: source tables, CSV exports, the warehouse and model artifacts."""
