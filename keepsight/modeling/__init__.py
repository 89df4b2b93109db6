"""Splitting, preprocessing, fitting and explaining churn models with Spark ML."""
