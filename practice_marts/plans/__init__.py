"""Scheduler-agnostic jobs that build and maintain warehouse tables."""
