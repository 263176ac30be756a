"""Structured Streaming jobs for landing files, calls, change records and the model request log."""
