"""Restartable Structured Streaming jobs that never drop late-arriving rows."""
