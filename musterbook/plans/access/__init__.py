"""Checks for unauthorized, stale and expiring access."""
