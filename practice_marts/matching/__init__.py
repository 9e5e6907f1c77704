"""Entity resolution for mantra names and session ids."""
