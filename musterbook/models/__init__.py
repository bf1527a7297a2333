"""Models for the access review: scoring, record linkage, topics and outlier detection. Training runs on Spark."""
