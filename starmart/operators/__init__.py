"""Shared DataFrame operators. None of them collects an entire group into a single task."""
