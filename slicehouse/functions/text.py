"""Normalize free-text columns for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_label(col_name: str) -> Column:
    """Lowercase a category or ship mode and trim leading and trailing spaces."""
    return F.lower(F.trim(col_name))


def normalize_product_name(col_name: str) -> Column:
    """Lowercase and trim a product name, and collapse repeated spaces."""
    return F.regexp_replace(normalize_label(col_name), " {2,}", " ")
