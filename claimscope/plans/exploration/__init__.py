"""Descriptive statistics for the full, unfiltered export."""
