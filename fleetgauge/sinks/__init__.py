"""Atomic writers that make jobs safe to restart."""
