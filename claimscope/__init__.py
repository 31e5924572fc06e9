"""Health insurance claims auditing and anomaly detection on Apache Spark."""

__version__ = "0.1.0"
