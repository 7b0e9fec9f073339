"""Spend, budget and cost anomaly queries for the analytics platform."""
