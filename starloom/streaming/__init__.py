"""Restartable micro-batch loads with Structured Streaming."""
