"""Batch jobs: each reads a source, writes a target and can be restarted after an interruption."""
