"""Correlations and factor models of the screened scores."""
