"""Data quality audits, validation, quarantine and reporting."""
