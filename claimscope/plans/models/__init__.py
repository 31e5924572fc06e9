"""Training, evaluating and explaining anomaly models."""
