"""Detect license texts and notices using winnowing fingerprints and banded sequence alignment."""
