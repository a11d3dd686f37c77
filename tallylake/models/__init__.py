"""Forecasting, scoring, segmentation and recommendation models trained on sales history."""
