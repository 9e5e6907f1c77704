"""Raw layer ingestion from nightly pulls, pushed messages and untyped imports."""
