"""Scoring, segmentation and forecasting models trained on transaction data."""
