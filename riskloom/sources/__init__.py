"""Typed table scans, CSV exchange, append-only run logs and log ingestion."""
