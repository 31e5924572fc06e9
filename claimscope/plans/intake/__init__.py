"""Ingestion, anonymisation and cleaning of exports."""
