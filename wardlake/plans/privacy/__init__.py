"""Masking, PHI scanning, redaction and research extracts."""
