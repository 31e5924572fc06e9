"""Cleaning, data quality audits, feature engineering and reporting for paid claims."""
