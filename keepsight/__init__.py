"""Keepsight: churn features, models and retention reports for subscription businesses, on Spark."""

__version__ = "0.1.0"
