"""Spark models of the loan portfolio: forecasts, a challenger, segmentation and anomaly scores."""
