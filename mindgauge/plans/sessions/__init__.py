"""Parsing and validating raw uploads."""
