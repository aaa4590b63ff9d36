"""Data quality checks: validation of landed runs, quarantine, and audits of the bronze archive."""
