"""Data-quality audits of an export."""
