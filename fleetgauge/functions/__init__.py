"""Column expressions for numbers, timestamps, coordinates, log lines and JSON text."""
