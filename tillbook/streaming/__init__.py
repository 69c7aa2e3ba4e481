"""Structured Streaming jobs that incrementally update result tables as orders and order changes arrive."""
