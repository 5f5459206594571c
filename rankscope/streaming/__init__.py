"""Structured Streaming jobs with checkpointed progress and changelog outputs."""
