"""Column expressions for timestamps, strings, casts and JSON payloads."""
