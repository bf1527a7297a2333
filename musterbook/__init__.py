"""Load office exports into Spark tables and reconcile contracts with badges and directory accounts."""

__version__ = "0.1.0"
