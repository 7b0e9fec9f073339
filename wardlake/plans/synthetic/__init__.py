"""Synthetic data for demos and load tests."""
