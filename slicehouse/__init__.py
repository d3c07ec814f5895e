"""Load a retail data warehouse on Spark in daily slices."""

__version__ = "0.1.0"
