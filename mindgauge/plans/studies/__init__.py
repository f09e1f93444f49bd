"""Restartable end-to-end jobs for the single-occasion and test-retest studies."""
