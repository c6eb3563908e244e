"""Readers for the datapoint store, log directories, exports and stored analytics."""
