"""Ingest listed files into the bronze and silver tables."""
