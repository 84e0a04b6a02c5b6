"""Forecasting and other models trained on the feature tables."""
