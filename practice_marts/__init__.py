"""Daily data marts built with Spark from an application's practice session log."""

__version__ = "0.1.0"
