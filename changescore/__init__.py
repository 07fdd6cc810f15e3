"""PySpark jobs for change data capture (CDC) history, churn scoring and platform monitoring."""

__version__ = "0.1.0"
