"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""
