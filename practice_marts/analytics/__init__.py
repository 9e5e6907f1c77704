"""Practice activity reports. Most read the daily mart to avoid scanning raw data."""
