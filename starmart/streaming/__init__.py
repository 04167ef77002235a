"""Structured Streaming jobs that incrementally update warehouse tables.

No job uses a watermark: late data is always processed, and results do not depend on micro-batch
boundaries. Every job takes streaming DataFrames and returns the started query.
"""
