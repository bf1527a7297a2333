"""Structured Streaming jobs that keep warehouse tables current between daily runs.

Checkpoints are stored in the warehouse and micro-batch writes are idempotent, so a job can restart without losing
or duplicating rows. No job uses a watermark, so late-arriving data is never dropped.
"""
