"""Data tests, freshness thresholds and audits."""
