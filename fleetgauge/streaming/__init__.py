"""Structured Streaming jobs that resume from checkpoints and never drop late data."""
