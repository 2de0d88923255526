"""Operators: fitted encoders and scalers, labels, sequences, splits, detection,
metrics, fusion, attribution and the distributed model trainers."""
