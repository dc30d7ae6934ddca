"""Prediction and clustering models. Each model is trained only on data available before its cutoff."""
