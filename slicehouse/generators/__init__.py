"""Reproducible sample data for the warehouse: random orders, new products and test copies."""
