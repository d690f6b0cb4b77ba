"""Predictive and clustering models trained on historical requests."""
