"""Fraud detection on claim saves: rules, risk levels, the flag store and review decisions."""
