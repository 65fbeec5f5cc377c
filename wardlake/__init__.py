"""A PySpark clinical lakehouse that turns raw hospital feeds into curated tables, patient profiles and alerts."""

__version__ = "0.1.0"
