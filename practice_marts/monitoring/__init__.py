"""Monitoring for the raw feed and the run schedule: freshness, volume, late data and drift."""
