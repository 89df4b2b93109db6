"""Evaluation metrics for churn scores, computed for any number of models and splits at once."""
