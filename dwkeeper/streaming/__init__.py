"""Structured Streaming versions of the monitors, restartable from a checkpoint."""
