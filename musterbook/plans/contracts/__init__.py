"""Contract history: service periods, overlaps and headcount."""
