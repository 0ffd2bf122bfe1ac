"""Prediction, segmentation and recommendation models trained on warehouse data."""
