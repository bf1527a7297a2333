"""Readers and writers for input tables, landing folders, export files, stored tables and the ingest ledger."""
