"""Fact tables and their rollups."""
