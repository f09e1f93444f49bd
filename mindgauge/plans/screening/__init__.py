"""Pairing stored scores and screening them for guessing, outliers, skewness and low reliability."""
