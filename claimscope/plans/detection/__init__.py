"""Rule evaluation, anomaly scoring and backtesting for saved claims."""
