"""Scoring of raw uploads and reliability analysis of the resulting scores."""
