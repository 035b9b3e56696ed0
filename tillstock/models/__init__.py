"""Forecasting, scoring and segmentation models, fitted with MLlib on Spark-aggregated features."""
