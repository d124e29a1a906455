"""Preference models: train/test splits, feature engineering, tree ensembles and evaluation metrics."""
