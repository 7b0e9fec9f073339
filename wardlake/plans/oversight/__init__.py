"""Data quality, platform health and audit queries."""
