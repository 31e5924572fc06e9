"""Unsupervised anomaly detection: scaling, isolation forests, evaluation and explanation."""
