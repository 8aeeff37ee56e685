"""Forecaster training and scoring. Samples, models and predictions are all DataFrames."""
